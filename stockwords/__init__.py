"""Spark jobs for Chinese stock-market news text.

The library reads raw crawled headline lines, cleans and segments them against
a supplied dictionary, removes stop words, and builds two results: a ranked
word-frequency table with a minimum-count threshold, and an inverted index from
(word, stock) to mention count and article URLs.  Every step is a DataFrame or
Column function, so Catalyst plans the whole job and it scales with the cluster.

The most used entry points are re-exported here.
"""

from stockwords.plans.inverted_index import inverted_index, run_inverted_index
from stockwords.plans.word_frequency import run_word_frequency, word_counts, word_frequency

__all__ = [
    "functions",
    "operators",
    "sources",
    "plans",
    "streaming",
    "inverted_index",
    "run_inverted_index",
    "run_word_frequency",
    "word_counts",
    "word_frequency",
]
