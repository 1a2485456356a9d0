"""wordtide: text analytics on Spark.

Four families of jobs, all expressed as DataFrame plans:

* hashtag trends over a status feed (batch and Structured Streaming),
* bigram models built from 2-gram corpus files,
* Markov text generation over those models, many walks at once,
* line filters and counts over collections of text files.
"""

__all__ = ["session", "schemas"]
