"""Archives whole, damaged, empty and missing.  All of them are made up for the test."""

from __future__ import annotations

import io
import zipfile

from stockflow.sources.archives import unpacked_files


def packed(*members):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        for name, data in members:
            archive.writestr(name, data)
    return out.getvalue()


def test_first_member_or_an_error(spark):
    good = packed(("folder/", b""), ("a.txt", "uf;município\n33;330450\n".encode()), ("b.txt", b"other"))
    rows = [("good", good), ("cut", good[:40]), ("latin", packed(("a.txt", "munic\xedpio".encode("latin-1")))),
            ("empty", packed()), ("none", None), ("text", b"no archive")]
    got = {r.path: r for r in unpacked_files(spark.createDataFrame(rows, "path string, archive binary")).collect()}
    assert (got["good"].member, got["good"].content, got["good"].error) == ("a.txt", "uf;município\n33;330450\n", None)
    assert all(got[k].content is None and got[k].error for k in got.keys() - {"good"}) and len(got) == 6
