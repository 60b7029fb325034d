"""pitchwire: social-feed analytics on Spark.

Captured forum and microblog payloads are mapped to one post/comment model,
archived without duplicates, cleaned, classified with a multinomial Naive
Bayes model and summarised as topic trends, heat rates and word counts, in
batch and on Structured Streaming.
"""

__version__ = "0.1.0"
