"""Tests for benchmark decontamination. All questions and the people in them are fictional."""

import pyarrow as pa
import pytest

from candlemill.llm.corpus import SCHEMAS
from candlemill.llm.decontamination import (
    build_contamination_report,
    drop_contaminated,
    find_leaks,
)
from candlemill.llm.templates import Slot, Templates
from tests.llm.support import (
    assert_preserves_columns,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

RACE_QUESTION_TEMPLATE = (
    "{} runs {} {} and {} runs {} {}. How much farther than {} does {} run?"
)
QUESTIONS = {
    1: RACE_QUESTION_TEMPLATE.format(
        "Tom", 3, "miles", "Ada", 5, "miles", "Tom", "Ada"
    ),
    2: "What is 12 + 7 * 3 - 44 / 2?",
    3: generate_text(3, 60),
    4: "Name the largest ocean.",
    5: "Die große Straße führt von Altdorf über den Fluß bis nach Neudorf.",
    6: "Too short",
    7: None,
}


@pytest.fixture
def benchmark(spark):
    return spark.createDataFrame(
        [*QUESTIONS.items(), (3, QUESTIONS[3])], SCHEMAS["benchmark"]
    )


def test_assigns_slot_types_to_words():
    templates = Templates.of(
        pa.array(["The cat of Émile ate $1,200.5 in two m—or 3", "m km"])
    )
    types = "".join(Slot(slot_type).name[:2] + " " for slot_type in templates.types)
    assert types == "LI LI LI NA LI UN NU LI NU UN LI NU LI UN "
    assert templates.offsets.tolist() == [0, 12, 14]


def test_detects_exact_and_value_substituted_copies_without_false_positives(
    spark, benchmark
):
    question_words = QUESTIONS[3].split()
    substituted = RACE_QUESTION_TEMPLATE.format(
        "Kim", 12.5, "km", "Lee", "twenty", "km", "Kim", "Lee"
    )
    cases = {
        QUESTIONS[1]: (1, 1.0, 0),
        # The first three words appear only in n-grams that are mostly placeholders.
        substituted: (1, 14 / 17, 4),
        f"{substituted} {QUESTIONS[1]}": (1, 1.0, 4),
        QUESTIONS[1].lower().replace("3", "4").replace(" ", "\n "): (1, 1.0, 1),
        RACE_QUESTION_TEMPLATE.format(
            "Kim", 1, "km", "Lee", 2, "km", "Sam", "Max"
        ): None,
        RACE_QUESTION_TEMPLATE.format(
            "Kim", 1, "km", "Kim", 2, "km", "Kim", "Kim"
        ): None,
        QUESTIONS[2]: (2, 1.0, 0),
        "What is 1 + 2 * 3 - 4 / 5?": None,
        " ".join(question_words[10:25]): (3, 0.25, 0),
        " ".join([*question_words[:30], "inserted", *question_words[30:]]): (3, 1.0, 0),
        " ".join(question_words[10:22]): None,
        QUESTIONS[4]: (4, 1.0, 0),
        QUESTIONS[5].upper(): (5, 1.0, 0),
        QUESTIONS[6]: None,
    }
    docs = documents(
        spark,
        [
            f"{generate_text(20, 30)} {passage} {generate_text(21, 30)}"
            for passage in cases
        ],
    )
    leaks = find_leaks(docs, benchmark).collect()
    actual = [
        (row.doc_id, (row.item_id, row.coverage, row.changed_slots)) for row in leaks
    ]
    assert sorted(actual) == [
        (n, leak) for n, leak in enumerate(cases.values()) if leak
    ]


def test_contamination_is_evaluated_per_row_on_edge_cases(spark, benchmark):
    question_words = QUESTIONS[3].split()
    clean_rows = [
        *make_edge_case_rows(),
        (80, " ".join(question_words[:7])),
        (81, " ".join(question_words[7:14])),
    ]
    contaminated_rows = [(60, QUESTIONS[1])] * 2 + [(None, QUESTIONS[3])]
    contaminated_rows += [(90, f"{generate_text(90, 60_000)} {QUESTIONS[4]}")]
    docs = with_conflicting_columns(documents(spark, clean_rows + contaminated_rows))
    retained_rows = assert_preserves_columns(drop_contaminated(docs, benchmark), docs)
    assert sort_rows(row[:2] for row in retained_rows) == sort_rows(clean_rows)

    report = build_contamination_report(
        docs, with_conflicting_columns(benchmark)
    ).collect()
    flagged = [(row.doc_id, row.item_ids) for row in report if row.contaminated]
    assert len(report) == len(clean_rows + contaminated_rows)
    assert sort_rows(flagged) == [(60, [1]), (60, [1]), (90, [4]), (None, [3])]


def test_empty_input(spark, benchmark):
    assert build_contamination_report(documents(spark, []), benchmark).collect() == []
    assert (
        drop_contaminated(documents(spark, [QUESTIONS[1]]), benchmark.limit(0)).count()
        == 1
    )
