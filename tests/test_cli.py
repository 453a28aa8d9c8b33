"""The command-line jobs read text, write the two programs' formats and replace old output."""

import os
import uuid

from stockwords.__main__ import main
from stockwords.sources.storage import scratch_path
from tests.test_fixture import DICTIONARY, LINES, STOP_WORDS


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def _lines(spark, path):
    files = sorted(f for f in os.listdir(_local(path)) if f.startswith("part-"))
    out = []
    for f in files:
        with open(os.path.join(_local(path), f), encoding="utf-8", newline="") as fh:
            out.extend(fh.read().split("\n")[:-1])
    return out


def test_cli_programs(spark):
    root = scratch_path(spark, "cli-" + uuid.uuid4().hex)
    spark.createDataFrame([(v,) for v in LINES], "value string").coalesce(1).write.text(root + "/in")
    spark.createDataFrame([(w,) for w in DICTIONARY], "word string").write.parquet(root + "/dict.parquet")
    spark.createDataFrame([(w,) for w in STOP_WORDS], "word string").write.parquet(root + "/stops.parquet")
    common = ["--dictionary", root + "/dict.parquet", "--stop-words", root + "/stops.parquet"]
    main(["word-frequency", "--k", "3", *common, "--counts", root + "/counts", "--single-file",
          root + "/in", root + "/wf"])
    assert _lines(spark, root + "/wf") == ["4\t公告", "4\t高速公路", "3\t科技", "3\t银行"]
    assert spark.read.parquet(root + "/counts").count() == 8
    main(["inverted-index", *common, "--single-file", root + "/in", root + "/ii"])
    main(["inverted-index", *common, "--single-file", root + "/in", root + "/ii"])
    got = _lines(spark, root + "/ii")
    assert got[0] == "高速公路 3\tsh600001,http://n.example/1 http://n.example/2 http://n.example/2 "
    assert len(got) == 13
