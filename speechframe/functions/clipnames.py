"""Expressions over corpus file names.

A clip is named <speaker:2><sentence:3><emotion:1><take:1>; its stem is the base name up
to the first dot, so '03a01Wa.v2.wav' and '03a01Wa.wav' share the stem '03a01Wa'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STEM_LENGTH = 7


def base_name(path: Column) -> Column:
    """Text after the last '/'."""
    return F.substring_index(path, "/", -1)


def folder(path: Column) -> Column:
    """Path up to (not including) its last '/'."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def is_wav(path: Column) -> Column:
    """Whether the base name ends in '.wav' in any letter case."""
    return F.lower(base_name(path)).endswith(".wav")


def stem(path: Column) -> Column:
    """Base name up to its first '.'."""
    return F.substring_index(base_name(path), ".", 1)


def speaker_code(stem_col: Column) -> Column:
    return F.substring(stem_col, 1, 2)


def sentence_code(stem_col: Column) -> Column:
    return F.substring(stem_col, 3, 3)


def emotion_code(stem_col: Column) -> Column:
    """Second-last character; empty when the stem is shorter than two characters."""
    return F.when(F.length(stem_col) >= 2, F.substring(stem_col, -2, 1)).otherwise(F.lit(""))


def take_code(stem_col: Column) -> Column:
    """Last character; empty for an empty stem."""
    return F.when(F.length(stem_col) >= 1, F.substring(stem_col, -1, 1)).otherwise(F.lit(""))
