from mailrisk.sources.eml_files import scan_eml


def test_reads_every_named_file_even_if_empty(spark, tmp_path):
    (tmp_path / "in box").mkdir()
    for name, content in (("a.eml", b"x: y"), ("empty.eml", b""), ("50% é.eml", b"z"), ("b.EML", b"no"), ("c.msg", b"no")):
        (tmp_path / "in box" / name).write_bytes(content)
    rows = {r.file_name: r for r in scan_eml(spark, str(tmp_path)).collect()}
    assert {n: (r.file_path, r.length, bytes(r.content)) for n, r in rows.items()} == {
        "a.eml": ("/in box/a.eml", 4, b"x: y"), "empty.eml": ("/in box/empty.eml", 0, b""), "50% é.eml": ("/in box/50% é.eml", 1, b"z")}
