"""Tests that input columns named like output columns are overwritten without affecting results."""

import pytest
from pyspark.sql.functions import lit

from tallyfit.llm.decontamination import find_contamination
from tallyfit.llm.language import LanguageModel
from tallyfit.llm.lines import remove_repeated_lines
from tallyfit.llm.personal_data import find_personal_data
from tallyfit.llm.simhash import near_duplicate_groups
from tallyfit.llm.substrings import remove_repeated_passages
from tallyfit.llm.suffix_dedup import remove_repeated_strings
from tallyfit.session import create_small_df
from tests.llm.cases import DUPLICATE_ROW, sort_rows

OPERATORS = {
    "contamination": lambda docs: find_contamination(
        docs, docs.selectExpr("1 AS item_id", "text")
    ),
    "language": lambda docs: LanguageModel.fit(
        docs, passes=1, label_name="doc_id"
    ).identify(docs),
    "lines": remove_repeated_lines,
    "near_duplicates": near_duplicate_groups,
    "passages": lambda docs: remove_repeated_passages(docs, 3),
    "personal_data": find_personal_data,
    "strings": lambda docs: remove_repeated_strings(docs, 12, batches=1),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_outputs_overwrite_conflicting_input_columns(spark, name):
    # The email address is synthetic.
    rows = [DUPLICATE_ROW, (2, f"jo@example.com\n{DUPLICATE_ROW[1]}"), (3, None)]
    docs = create_small_df(spark, rows, "doc_id bigint, text string")
    expected = OPERATORS[name](docs)
    conflicting_cols = {
        column: lit("taken")
        for column in expected.columns
        if column not in docs.columns
    }
    actual = OPERATORS[name](docs.withColumns(conflicting_cols))
    assert actual.columns == expected.columns and sort_rows(
        actual.collect()
    ) == sort_rows(expected.collect())
