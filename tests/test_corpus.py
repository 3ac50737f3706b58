import pytest

QUERIES = [
    "scan_audio_files",
    "parse_clip_names",
    "lookup_emotion",
    "lookup_speaker",
    "lookup_sentence",
    "clip_metadata",
    "reject_clip_names",
    "duplicate_audio_content",
    "speaker_class_distribution",
    "class_distribution",
]


def test_known_names(spark):
    from speechframe.operators import corpus as ops

    listing = spark.createDataFrame(
        [
            ("/c/a/03a01Wa.wav",),
            ("/c/a/03a01Wa.v2.wav",),
            ("/c/b/99a01Wa.wav",),
            ("/c/b/03a03Wa.wav",),
            ("/c/b/03a01Xa.wav",),
            ("/c/b/.DS_Store",),
            ("/c/b/03a01Wa.WAV",),
            ("/c/b/x.wav",),
        ],
        "path string",
    )
    speakers = spark.createDataFrame([("03", 0, 31)], "speaker_id string, gender int, age int")
    sentences = spark.createDataFrame(
        [("a01", "Der Lappen liegt auf dem Eisschrank.", "The cloth is on the fridge.")],
        "text_id string, text_de string, text_en string",
    )
    emotions = spark.createDataFrame([("W", "wut")], "emotion_code string, emotion string")
    classified = ops.classify_files(listing, speakers, sentences, emotions)
    reasons = {r.path: r.reason for r in ops.reject_clip_names(classified).collect()}
    assert reasons == {
        "/c/b/99a01Wa.wav": "speaker",
        "/c/b/03a03Wa.wav": "sentence",
        "/c/b/03a01Xa.wav": "emotion",
        "/c/b/.DS_Store": "malformed",
        "/c/b/x.wav": "malformed",
    }
    meta = {r.filepath: r for r in ops.clip_metadata(classified).collect()}
    assert set(meta) == {"/c/a/03a01Wa.wav", "/c/a/03a01Wa.v2.wav", "/c/b/03a01Wa.WAV"}
    row = meta["/c/a/03a01Wa.v2.wav"]
    assert (row.filename, row.gender, row.age, row.emotion, row.instance) == (
        "03a01Wa",
        0,
        31,
        "wut",
        "a",
    )
    parsed = {r.path: r for r in ops.parse_clip_names(listing).collect()}
    assert parsed["/c/b/x.wav"].emotion_code == "" and parsed["/c/b/x.wav"].take == "x"
    assert "/c/b/.DS_Store" not in parsed
