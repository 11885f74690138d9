"""kvforge: keyed batch analytics on Spark DataFrames.

Word counts and text statistics over comma-separated text, sparse matrix algebra over
coordinate lists, strict text readers and writers, user map/reduce functions, file jobs
and streaming word counts. Every operator takes and returns DataFrames, so Spark plans,
distributes and optimizes the work.
"""

__version__ = "0.1.0"
