"""Test the source readers. All malformed files and error messages here are synthetic."""

import json

import pytest
from pyspark.sql.functions import inline, lit

from fleetwatt.sources import archives, files, responses, workbooks
from fleetwatt.sources.byte_ranges import RANGE_BYTES_SETTING
from fleetwatt.sources.tables import literal_table
from tests.inputs import (
    at,
    day,
    make_extract_df,
    make_cell_grid,
    make_response,
    make_workbook,
    make_zip,
)
from tests.support import assert_rows, get_max_partition_share


def test_files_are_selected_by_name(spark, source):
    names = [
        "20240301_a.csv",
        "20240302_a.part-1.csv",
        "20240302_a.part-2.csv",
        "20240303_b.csv",
        "20241301_a.csv",
    ]
    paths = [source.write(name, "") for name in names]
    selected = files.list_dated_files(
        spark, source.dir, day("2024-03-02"), skip={day("2024-03-03")}, suffix=".csv"
    )
    assert selected == paths[1:3]
    assert files.find_latest_files(paths[:4], r"\d+_(\w)\.csv") == {
        ("a",): paths[1:3],
        ("b",): paths[3:4],
    }
    loaded_df = literal_table(
        spark, "name string", [("20240302_a.part-1.csv",), ("20240303_b.csv",), (None,)]
    )
    assert files.find_unloaded_files(source.dir, paths[:4], loaded_df) == [
        paths[0],
        paths[2],
    ]


@pytest.mark.parametrize("note", ['"a, ""b"""', '"a\nb"'])
def test_large_file_is_split_even_with_multiline_values(spark, source, note):
    session = spark.newSession()
    session.conf.set(RANGE_BYTES_SETTING, "4000")
    path = source.write(
        "large.csv", "Id,Note\n" + "".join(f"{i},{note}\n" for i in range(5000))
    )
    df = files.read_delimited(session, [path], "id int, note string")
    assert_rows(
        df.select("id", "note"),
        [(i, note[1:-1].replace('""', '"')) for i in range(5000)],
    )
    assert get_max_partition_share(df) < 0.2


def test_delimited_files_with_schema_drift_and_ragged_rows(spark, source):
    paths = [
        source.write(
            "20240301 [a]+é.csv",
            '\ufeffId Caso;Descripción\n1;"a;""b""\r\nc"\n2\n3;"";surplus\n',
        ),
        source.write(
            "20240302.part-7.csv", "Nuevo;descripcion;ID_CASO\r\nx; padded ;four\r\n"
        ),
        source.write("empty.csv", ""),
    ]
    df = files.read_delimited(
        spark, paths, "id_caso int, descripcion string", ";"
    ).drop("folder_name")
    file_metadata = ("20240301 [a]+é.csv", day("2024-03-01"))
    expected = [
        (1, 'a;"b"\r\nc', *file_metadata),
        (2, None, *file_metadata),
        (3, "", *file_metadata),
    ]
    assert_rows(df, [*expected, (None, " padded ", "20240302.csv", day("2024-03-02"))])


def test_delimited_files_with_non_utf8_encodings(spark, source):
    for encoding in ("UTF-16LE", "ISO-8859-1"):
        path = source.write(
            f"{encoding}.csv", "Año,Nota\r\n2024,señal\r\n".encode(encoding)
        )
        df = files.read_delimited(
            spark, [path], "ano int, nota string", encoding=encoding
        )
        assert_rows(df.select("ano", "nota"), [(2024, "señal")])


def test_csv_members_are_streamed_from_archives(spark, source):
    members = {
        "a.csv": 'Stop,Fare\n"Ñ, ""x""\ny",1.5\n"",\n,2\n',
        "bare.csv": "Stop\n",
        "notes.txt": "x\ny\n",
    }
    paths = [
        source.write("taps-20240301.zip", make_zip(members)),
        source.write("cut.zip", make_zip(members)[:40]),
    ]
    paths.append(source.write("empty [1].zip", ""))
    df = archives.read_zipped_csv(
        archives.list_csv_members(spark, paths), "fare double, stop string, line string"
    )
    file_metadata = ("taps-20240301.zip", day("2024-03-01"), "a.csv")
    assert_rows(
        df,
        [
            (*file_metadata, 1.5, 'Ñ, "x"\ny', None),
            (*file_metadata, None, "", None),
            (*file_metadata, 2.0, None, None),
        ],
    )


@pytest.mark.parametrize("field", [None, "data"])
def test_truncated_json_yields_no_records(spark, field):
    records = [{"id": 12, "name": "a"}, None, {"id": "x", "name": "b"}]
    valid_json = json.dumps(
        {"data": records, "page": 1} if field else records, indent=1
    )
    malformed = [valid_json[:length] for length in range(len(valid_json))] + [
        None,
        "502 upstream timed out",
    ]
    landed_df = make_extract_df(
        spark,
        "landed_files",
        [
            make_response("feed", body)
            for body in [valid_json, {"error": "no"}, *malformed]
        ],
    )
    parsed_df = responses.parse_json_records(
        landed_df, "id int, name string", field
    ).select("id", "name")
    assert_rows(parsed_df, [(12, "a"), (None, "b")])
    assert responses.find_malformed_json(landed_df).count() == len(malformed)


def test_truncated_xml_is_malformed(spark):
    valid_xml = '<s:all xmlns:s="urn:x"><s:item><a> 1 &amp; 2</a></s:item><s:item><a/></s:item></s:all>'
    bodies = [valid_xml[:length] for length in range(len(valid_xml) + 1)] + [
        None,
        "502 upstream timed out",
    ]
    landed_df = make_extract_df(
        spark, "landed_files", [make_response("feed", body) for body in bodies]
    )
    documents_df = responses.parse_xml_documents(
        landed_df, "item array<struct<a: string>>"
    )
    assert_rows(
        documents_df.filter("NOT malformed").select("item.a"), [([" 1 & 2", ""],)]
    )
    assert documents_df.filter("malformed").count() == len(bodies) - 1


def test_links_come_only_from_anchors_outside_comments(spark):
    page = """<A class='x' HREF = 'one.zip'><a title="a > href='no'" data-href="no" href="two.zip"><a name=top>
        <!-- <a href="no">
        --><link href="no"><abbr href="no"><img alt="<a href='no'>"><a
        href=three.zip>"""
    assert spark.range(1).select(responses.links(lit(page))).first()[0] == [
        "one.zip",
        "two.zip",
        "three.zip",
    ]


def test_read_feed_supports_directory_of_raw_files(spark, source):
    source.write("substation/S 1/a.csv", "\ufeffañ;1".encode("utf-16-le") + b"x")
    source.write("substation/b.csv", "b".encode("utf-16-le"))
    feed_df = responses.read_feed(spark, source.dir, "substation", "UTF-16LE").select(
        "file_path", "site", "body"
    )
    assert_rows(
        feed_df,
        [("substation/S 1/a.csv", "S 1", "añ;1"), ("substation/b.csv", None, "b")],
    )


def test_invalid_workbooks_report_rejection_reason(spark):
    valid_workbook = make_workbook(
        {"Other": {}, "Data": make_cell_grid([["Name"], ["x"]])}
    )
    bodies = {
        "good": valid_workbook,
        "cut": valid_workbook[:100],
        "null": None,
        "other": make_workbook({"Other": {}}),
        "zip": make_zip({}),
    }
    landed_df = make_extract_df(
        spark,
        "landed_files",
        [make_response("f", body, name=name) for name, body in bodies.items()],
    )
    sheets_df = workbooks.read_sheets(landed_df, "Data", header_row=1)
    unreadable = [
        (f"f/{name}", workbooks.UNREADABLE) for name in ("cut", "null", "zip")
    ]
    assert_rows(
        workbooks.find_rejected_workbooks(sheets_df),
        [*unreadable, ("f/other", workbooks.SHEET_NOT_FOUND)],
    )
    assert_rows(
        workbooks.cells_to_columns(sheets_df, ["Absent", "Name"]), [(None, "x")]
    )
    assert_rows(workbooks.filter_valid_rows(sheets_df).select("row"), [(2,)])


def test_workbook_with_inline_strings_and_implicit_cell_references(spark):
    cells = '<c r="Z1"><v>1.5</v></c><c t="inlineStr"><is><r><t>a</t></r><r><t>b</t></r></is></c>'
    parts = {
        "xl/workbook.xml": '<w xmlns:r="urn:r"><sheet name="Form" r:id="x"/></w>',
        "xl/_rels/workbook.xml.rels": '<r><Relationship Id="x" Target="/xl/form.xml"/></r>',
        "xl/form.xml": f"<w><row>{cells}</row></w>",
    }
    form_df = workbooks.read_sheets(
        make_extract_df(spark, "landed_files", [make_response("f", make_zip(parts))]),
        "Form",
    )
    assert_rows(
        form_df.select(inline("cells")), [("Z1", "1.5", 1.5), ("AA1", "ab", None)]
    )
