"""HTML tables: unclosed cells, entities, padding, several tables."""

from __future__ import annotations

from slateworks.sources.html import html_tables, page_tables_of

# A made-up page with irregular markup.
PAGE = """<html><body><nav>Home &amp; Teams<br></nav>
<table><tr><th>Player</th><th>#</th><th>Pos</th></tr>
<tr><td><a href="/p/1">Jo  O'Rourke</a></td><td>7<td>G</tr>
<tr><td>Ash&nbsp;Stone</td></tr></table>
<p>between</p>
<table><tr><td>Port Calder</td></tr><tr><td> PG1 - A. Stone </td></tr></table>
</body></html>"""


def test_parser_reads_unclosed_cells_and_entities():
    tables = page_tables_of(PAGE)
    assert [t["table_pos"] for t in tables] == [1, 2]
    assert tables[0]["rows"] == [["Player", "#", "Pos"], ["Jo O'Rourke", "7", "G"], ["Ash Stone"]]
    assert tables[1]["rows"] == [["Port Calder"], ["PG1 - A. Stone"]]


def test_html_tables_pads_short_rows(spark):
    pages = spark.createDataFrame([("pg", PAGE), ("empty", "<html>no tables</html>"), ("none", None)], "page_id string, html string")
    rows = sorted((r["page_id"], r["table_pos"], r["row_pos"], tuple(r["cells"])) for r in html_tables(pages).collect())
    assert rows == [
        ("pg", 1, 1, ("Player", "#", "Pos")),
        ("pg", 1, 2, ("Jo O'Rourke", "7", "G")),
        ("pg", 1, 3, ("Ash Stone", None, None)),
        ("pg", 2, 1, ("Port Calder",)),
        ("pg", 2, 2, ("PG1 - A. Stone",)),
    ]
