"""speechframe: speech-emotion analytics as Spark jobs.

Audio corpora become labelled, versioned feature tables; feature tables are profiled,
split, scaled and used to train neural classifiers across a cluster; trained models
score tables and streams of requests. Every operator is a function from DataFrames to
DataFrames so that Catalyst plans the work and the data never has to fit in one place.
"""

__version__ = "0.1.0"
