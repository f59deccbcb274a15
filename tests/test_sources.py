import gzip
import json
import os
import tempfile

from pyspark.sql import types as T
from driftwood.plans import listening as L


def _tree():
    root = tempfile.mkdtemp(prefix="tree-")
    os.makedirs(os.path.join(root, "a", "b"))
    # Made-up event lines; the second file has enough lines to be read in many splits.
    small = [{"ts": i, "page": "NextSong", "userId": "1"} for i in range(3)]
    big = [{"ts": 1000 + i, "page": "Home" if i % 3 else "NextSong", "userId": str(i % 7)} for i in range(2000)]
    with open(os.path.join(root, "a", "one.json"), "w") as fh:
        fh.write("\n".join(json.dumps(r) for r in small))
    with open(os.path.join(root, "a", "b", "two.json"), "w") as fh:
        fh.write("\n".join(json.dumps(r) for r in big) + "\n")
    with open(os.path.join(root, "a", "notes.txt"), "w") as fh:
        fh.write("not json\n")
    return root, small, big


def test_event_files_keep_declared_schema(spark):
    root, small, big = _tree()
    df = L.read_event_files(spark, root)
    assert df.columns[:2] == ["source_file", "line_no"] and df.count() == len(small) + len(big)
    assert dict(df.dtypes)["ts"] == "bigint"


def test_catalog_schema_types(spark):
    assert isinstance(L.CATALOG_SCHEMA["year"].dataType, T.IntegerType)
