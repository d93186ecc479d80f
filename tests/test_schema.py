import pytest

from adweir.errors import ConfigError
from adweir.schema import COLUMN_OF_FIELD, Field, FieldList


def test_type_and_mode_are_case_insensitive_and_mode_is_optional(tmp_path):
    path = tmp_path / "fields.json"
    path.write_text(
        '[{"name": "a", "type": "Timestamp"}, {"name": "b", "type": "integer", "mode": "required"}]'
    )
    fields = FieldList.load(str(path))
    assert list(fields) == [
        Field("a", "TIMESTAMP"),
        Field("b", "INTEGER", required=True),
    ]
    assert fields.struct.simpleString() == "struct<a:timestamp_ntz,b:bigint>"


@pytest.mark.parametrize(
    "text",
    [
        "[",
        "[]",
        '{"name": "a", "type": "STRING"}',
        '[{"type": "STRING"}]',
        '[{"name": "a", "type": "GEOGRAPHY"}]',
        '[{"name": "a", "type": "STRING", "mode": "REPEATED"}]',
        '[{"name": "a", "type": "STRING"}, {"name": "A", "type": "STRING"}]',
    ],
)
def test_invalid_schema_file_raises_on_load(tmp_path, text):
    (tmp_path / "fields.json").write_text(text)
    with pytest.raises(ConfigError):
        FieldList.load(str(tmp_path / "fields.json"))


def test_missing_schema_file_raises_on_load(tmp_path):
    with pytest.raises(ConfigError, match="cannot read"):
        FieldList.load(str(tmp_path / "absent.json"))


def test_every_raw_field_has_a_column_name():
    assert FieldList.bundled("raw").without("event_time").names == list(COLUMN_OF_FIELD)
