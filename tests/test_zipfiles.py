"""Members of ZIP archives, read in place."""

from __future__ import annotations

import zipfile

import pytest

from caseledger.sources import zipfiles


def test_members_of_all_archives_are_read_by_line(spark, tmp_path):
    # Made-up archives.
    members = {"a.zip": {"x/one.csv": "h\n1,é\n", "two.csv": "", "notes.txt": "no"},
               "b c.zip": {"one.csv": "a\r\nb\n\nc", "long.csv": "\n".join(f"{n},{'y' * 50}" for n in range(200_000))},
               "empty.zip": {}}
    paths = []
    for name, texts in members.items():
        paths.append(str(tmp_path / name))
        with zipfile.ZipFile(paths[-1], "w", compression=zipfile.ZIP_DEFLATED) as archive:
            archive.mkdir("folder.csv")
            for member, text in texts.items():
                archive.writestr(member, text)
    paths[0] = f"file://{paths[0]}"
    found = {}
    for row in zipfiles.read_zip_members(spark, paths).collect():
        found.setdefault((row.archive, row.member), {})[row.line_no] = row.line
    assert {key: "\n".join(lines[n] for n in range(1, len(lines) + 1)) for key, lines in found.items()} == {
        (archive, member): text for archive, texts in members.items() for member, text in texts.items()
        if member.endswith(".csv")}
    table = spark.createDataFrame([(f"file:{paths[1]}",)], "path string")
    assert zipfiles.read_zip_members(spark, table, ".txt").count() == 0
    assert zipfiles.read_zip_members(spark, []).count() == 0


def test_only_the_needed_ranges_are_read(tmp_path):
    path = tmp_path / "large.zip"
    with zipfile.ZipFile(path, "w") as archive:
        archive.writestr("large.bin", b"0" * 20_000_000)
        archive.writestr("small.csv", "a\nb")
    with zipfiles.open_archive(str(path)) as archive:
        read, source = [], archive.fp

        class Watched:
            def __getattr__(self, name):
                return getattr(source, name)

            def read(self, size=-1):
                data = source.read(size)
                read.append(len(data))
                return data

        archive.fp = Watched()
        assert archive.read("small.csv") == b"a\nb"
    assert sum(read) < 100_000


def test_a_broken_archive_fails_the_job(spark, tmp_path):
    (tmp_path / "broken.zip").write_bytes(b"not an archive")
    with pytest.raises(Exception, match="BadZipFile"):
        zipfiles.read_zip_members(spark, [str(tmp_path / "broken.zip")]).count()
