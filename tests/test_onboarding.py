"""Raw workbooks and branches that are taken on from their raw files."""

import datetime as dt
import io
import zipfile

from sheetstar import jobs
from sheetstar.sources.tables import Sources

LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
FILES = "arquivo string, conteudo binary"


def _workbook(rows: str, texts: str = "") -> bytes:
    """A workbook made up for the tests; its first sheet is the part named second."""
    kinds = {"a": "worksheet", "b": "worksheet", "c": "styles", "d": "sharedStrings"}
    targets = {"a": "worksheets/sheet1.xml", "b": "/xl/worksheets/sheet2.xml", "c": "styles.xml", "d": "sharedStrings.xml"}
    links = "".join(f'<Relationship Id="{k}" Type="{LINKS}/{kinds[k]}" Target="{targets[k]}"/>' for k in kinds)
    parts = {
        "workbook.xml": f'<workbook xmlns:r="{LINKS}"><sheets><sheet name="V" r:id="b"/><sheet name="N" r:id="a"/></sheets></workbook>',
        "_rels/workbook.xml.rels": f"<Relationships>{links}</Relationships>",
        "styles.xml": '<styleSheet><numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/><numFmt numFmtId="165" '
        'formatCode="[Red]&quot;dia&quot; 0.00"/></numFmts><cellXfs><xf numFmtId="0"/><xf numFmtId="164"/><xf numFmtId="165"/>'
        '<xf numFmtId="14"/></cellXfs></styleSheet>',
        "worksheets/sheet1.xml": "<worksheet><sheetData/></worksheet>",
        "worksheets/sheet2.xml": f'<worksheet xmlns="urn:x"><sheetData>{rows}</sheetData></worksheet>',
        "sharedStrings.xml": f"<sst>{texts}</sst>",
    }
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in parts.items():
            archive.writestr(f"xl/{name}", content)
    return packed.getvalue()


def _inline(place: str, text: str) -> str:
    return f'<c r="{place}" t="inlineStr"><is><t>{text}</t></is></c>'


HEADERS = "".join(
    _inline(f"{column}1", name)
    for column, name in {"A": "Nome", "B": "Data do Pagamento", "C": "Valor parcela", "D": "WhatsApp", "AA": "Quantidade de vezes"}.items()
)


def test_landed_workbooks_have_the_columns_of_loaded_sales(spark, source_small):
    S = Sources(spark, source_small)
    found = jobs.raw_workbook_ingest(spark, source_small)
    assert found.dtypes == S.instalment_rows.dtypes
    assert found.count() == found.select("arquivo", "linha").distinct().count() > 0
    assert found.filter("data_do_pagamento IS NOT NULL AND valor_parcela_num IS NOT NULL AND nome IS NOT NULL").count() > 0


def _months(frame):
    return sorted(map(tuple, frame.collect()))
