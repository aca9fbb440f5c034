"""Small document tables for the tests here."""

import pytest


@pytest.fixture()
def documents(spark):
    """Build a table of documents from {doc_id: text} or a list of pairs, with clashing extra columns."""

    def build(rows):
        rows = list(rows.items()) if isinstance(rows, dict) else rows
        return spark.createDataFrame(
            [(i, t, "en", "made up", 7, "x") for i, t in rows],
            "doc_id bigint, text string, lang string, source string, n bigint, hash string",
        )

    return build
