import re
import unicodedata
from collections import Counter
from operator import itemgetter

from pyspark.sql import functions as F

from adweir.analytics.table_quality import TEXT_COLUMNS
from adweir.functions.crypto import decrypt
from adweir.plans import privacy
from adweir.plans.run import SAMPLE_KEYS
from tests import brute_force as slow
from tests.support import assert_same_rows, values


def test_deidentify_columns(spark, tables):
    def mask_text(text):
        mask_chars = {"Lu": "X", "Ll": "x", "Nd": "n"}
        return text and "".join(
            mask_chars.get(unicodedata.category(char), char) for char in text
        )

    result_df = privacy.deidentify_columns(spark, tables.folder)
    expected = [
        {
            name: row[name]
            for name in ("row_id", "site_tag", "revenue", "salesperson_id")
        }
        | {
            "products": row["products"] and "[REDACTED]",
            "salesperson": slow.compute_token(row["salesperson"]),
            "remarks": mask_text(row["remarks"]),
        }
        for row in tables["partner_rows"]
    ]
    decrypted_id = decrypt(F.col("salesperson_id"), SAMPLE_KEYS["cipher"])
    assert_same_rows(result_df.withColumn("salesperson_id", decrypted_id), expected)
    encrypted_ids = set(values(result_df, "salesperson_id"))
    plaintext_ids = {row["salesperson_id"] for row in expected}
    assert len(encrypted_ids) == len(
        plaintext_ids
    ) and encrypted_ids & plaintext_ids <= {None, ""}


def test_deidentify_inspected(spark, tables):
    expected = [
        {"row_id": row["row_id"], "remarks": slow.redact_text(row["remarks"])[0]}
        for row in tables["partner_rows"]
    ]
    assert_same_rows(privacy.deidentify_inspected(spark, tables.folder), expected)


def test_person_name_redaction_only_changes_names(spark, tables):
    result = dict(
        values(privacy.person_name_redaction(spark, tables.folder), "row_id", "remarks")
    )
    assert len(result) == len(tables["partner_rows"])
    for row in tables["partner_rows"]:
        redacted = result[row["row_id"]]
        if redacted != row["remarks"]:
            unredacted_parts = map(re.escape, redacted.split("[PERSON_NAME]"))
            assert re.fullmatch(".{1,60}?".join(unredacted_parts), row["remarks"])
        assert not re.search(r"(^|\s)@[a-z]", redacted or "")


def test_note_name_redaction_removes_all_occurrences_of_titled_names(spark, tables):
    result = dict(
        values(
            privacy.note_name_redaction(spark, tables.folder), "note_id", "note_text"
        )
    )
    notes = {row["note_id"]: row["note_text"] for row in tables["account_notes"]}
    original, redacted = (
        "\n".join(filter(None, texts.values())) for texts in (notes, result)
    )
    surnames = set(
        re.findall(r"\b(?:Mr|Ms|Dr)\.? (?:[A-Z][a-z]+ )?([A-Z][a-z]+)[ .,]", original)
    )
    assert result.keys() == notes.keys() and surnames.isdisjoint(
        re.findall(r"\w+", redacted)
    )
    for word in ("Monday", "Finance", "Moved"):
        assert redacted.count(word) == original.count(word)


def test_deidentify_all_sources(spark, tables):
    rows = [
        (row if feed == "csv" else slow.with_tokens(row)) | {"feed": feed}
        for feed, records in slow.parse_feed_records(tables).items()
        for row in slow.filter_accepted(records)
    ]
    expected = [
        {
            "SalespersonId": salesperson_id,
            "feed_count": len({row["feed"] for row in group}),
            "name_count": len(
                {row["Salesperson"] for row in group if row["Salesperson"]}
            ),
            "row_count": len(group),
            "revenue": slow.total(group, "Revenue"),
        }
        for salesperson_id, group in slow.group_rows(
            rows, itemgetter("SalespersonId")
        ).items()
        if salesperson_id
    ]
    assert_same_rows(privacy.deidentify_all_sources(spark, tables.folder), expected)


def test_sensitive_column_scan(spark, tables):
    cell_counts, finding_counts = Counter(), Counter()
    for row in tables["ad_history"]:
        for column in TEXT_COLUMNS:
            keys = [
                (row["source_system"], column, detector)
                for detector in slow.redact_text(row[column])[1]
            ]
            finding_counts.update(keys)
            cell_counts.update(set(keys))
    expected = [
        dict(
            zip(("source_system", "column_name", "detector"), key),
            cell_count=n,
            finding_count=finding_counts[key],
        )
        for key, n in cell_counts.items()
    ]
    assert_same_rows(privacy.sensitive_column_scan(spark, tables.folder), expected)
