"""Command line: the word ranking and the headline index as Spark jobs.

    python -m stockwords word-frequency --k 50 --dictionary D --stop-words S IN OUT [--counts C]
    python -m stockwords inverted-index --dictionary D --stop-words S IN OUT [--style bracket]

IN is a news text file or folder (UTF-8 lines).  D and S are word lists: a
Parquet table with a ``word`` column, or a text file with one word per line.
Errors raise and the process exits non-zero.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwords.plans.inverted_index import run_inverted_index
from stockwords.plans.word_frequency import run_word_frequency


def read_word_list(spark: SparkSession, path: str) -> DataFrame:
    """A word list from Parquet (column ``word``) or from text, one word per line."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path).select("word")
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("word"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="stockwords")
    sub = parser.add_subparsers(dest="command", required=True)
    wf = sub.add_parser("word-frequency", help="rank words seen at least k times")
    wf.add_argument("--k", type=int, required=True)
    wf.add_argument("--counts", help="where to save the unsorted counts for reuse")
    wf.add_argument("--scope", choices=["line", "title"], default="line")
    ii = sub.add_parser("inverted-index", help="build the word-stock index")
    ii.add_argument("--style", choices=["tab", "bracket"], default="tab")
    for p in (wf, ii):
        p.add_argument("--dictionary", required=True)
        p.add_argument("--stop-words", required=True)
        p.add_argument("--single-file", action="store_true")
        p.add_argument("--partitions", type=int, help="spread a small input over this many tasks")
        p.add_argument("input")
        p.add_argument("output")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("stockwords-" + args.command).getOrCreate()
    dictionary = read_word_list(spark, args.dictionary)
    stop_words = read_word_list(spark, args.stop_words)
    if args.command == "word-frequency":
        run_word_frequency(spark, args.input, args.output, args.k, dictionary, stop_words,
                           counts_path=args.counts, scope=args.scope, single_file=args.single_file,
                           partitions=args.partitions)
    else:
        run_inverted_index(spark, args.input, args.output, dictionary, stop_words,
                           style=args.style, single_file=args.single_file, partitions=args.partitions)


if __name__ == "__main__":
    main()
