import gzip
import json
import os
import tempfile

from pyspark.sql import functions as F
from driftwood.streaming import weblogs as SW

# Made-up access-log lines; the last one does not parse.
LOG = ['h{0} - - [05/Mar/2020:23:30:0{0} -0400] "GET /p{0} HTTP/1.0" 200 {0}'.format(i) for i in range(6)] + ["junk"]


def _write_gz(root, rel, lines):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_structuring_survives_restarts_without_duplicates(spark):
    run = tempfile.mkdtemp(prefix="s-")
    inbox, out, ckpt = f"{run}/in", f"{run}/out", f"{run}/ck"
    _write_gz(inbox, "access/d1/a.log.gz", LOG[:4])
    SW.structure_log_stream(spark, inbox, "access/*/*.gz", out, ckpt).awaitTermination()
    SW.structure_log_stream(spark, inbox, "access/*/*.gz", out, ckpt).awaitTermination()
    _write_gz(inbox, "access/d2/b.log.gz", LOG[4:] + [LOG[0]])
    SW.structure_log_stream(spark, inbox, "access/*/*.gz", out, ckpt).awaitTermination()
    got = SW.read_structured(spark, out)
    assert got.count() == len(LOG) + 1
    assert got.where(F.col("host").isNull()).select("value").first()[0] == "junk"
    assert {r.log_file for r in got.select("log_file").distinct().collect()} == {"access/d1/a.log.gz",
                                                                                 "access/d2/b.log.gz"}


def test_host_counts_continue_after_restart(spark):
    run = tempfile.mkdtemp(prefix="h-")
    inbox, out, ckpt = f"{run}/in", f"{run}/out", f"{run}/ck"
    _write_gz(inbox, "access/d1/a.log.gz", [LOG[1], LOG[1], LOG[2]])
    SW.host_count_stream(spark, inbox, "access/*/*.gz", out, ckpt).awaitTermination()
    _write_gz(inbox, "access/d2/b.log.gz", [LOG[1], "junk"])
    SW.host_count_stream(spark, inbox, "access/*/*.gz", out, ckpt).awaitTermination()
    got = {r.host: r["count"] for r in SW.read_host_counts(spark, out).collect()}
    assert got == {"h1": 3, "h2": 1, None: 1}


def _event(log_file, line_no, ts, page="NextSong"):
    return {"log_file": log_file, "line_no": line_no, "ts": ts, "page": page, "userId": "1"}
