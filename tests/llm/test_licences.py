from itertools import permutations

import pytest

from kerbline.llm import jobs
from kerbline.llm.licence_notices import NOTICES
from kerbline.llm.licences import scan_licences, train_licence_scanner
from tests.llm.support import collect_by_id, make_text, table, with_conflicting_columns

# Synthetic licence notices; none matches a template verbatim.
PARAPHRASED_LICENCES = {
    "This project is distributed under the MIT license, see the file.": "MIT",
    'Licensed under the Apache License, Version 2.0 (the "License");': "Apache",
    "# you can redistribute it and/or modify it under the terms of the GNU\r\n# Lesser General Public License": "LGPL",
    "Photo by a visitor, licensed under CC BY-SA 3.0": "CC-BY-SA",
    "Text is available under CC BY 4.0 unless noted.": "CC-BY",
    "© 2020 Example Ltd. ALL RIGHTS RESERVED": "proprietary",
}
NON_LICENCE_TEXTS = [
    "Er kam mit dem Zug.",
    "The apache helicopter landed.",
    "You need a license to fish here.",
    "All is well.",
]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (None, None),
        *(
            (seed, f"{make_text(seed)}\nReleased under the MIT License.")
            for seed in range(100)
        ),
    ]
    return train_licence_scanner(table(spark, rows))


def detect_licences(spark, model, texts) -> list[list[str]]:
    return [
        row.licences
        for row in sorted(
            scan_licences(table(spark, enumerate(texts)), model).collect()
        )
    ]


def test_detects_correct_family_for_every_template(spark, model):
    families, templates = zip(
        *((family, text) for family, texts in NOTICES.items() for text in texts),
        strict=True,
    )
    assert detect_licences(spark, model, templates) == [[family] for family in families]


def test_detects_paraphrases_and_ignores_unrelated_mentions(spark, model):
    assert detect_licences(spark, model, PARAPHRASED_LICENCES) == [
        [family] for family in PARAPHRASED_LICENCES.values()
    ]
    assert detect_licences(spark, model, NON_LICENCE_TEXTS) == [[]] * len(
        NON_LICENCE_TEXTS
    )


def test_detects_all_licences_in_paragraph_in_declaration_order(spark, model):
    # Synthetic licence notices.
    expected_families = {
        "SPDX-License-Identifier: MIT\nSPDX-License-Identifier: Apache-2.0": [
            "MIT",
            "Apache",
        ],
        "All rights reserved. Licensed under the Apache License, Version 2.0.": [
            "proprietary",
            "Apache",
        ],
        "Text licensed under CC BY-NC 4.0, photos licensed under CC BY 4.0.": [
            "CC-BY-NC",
            "CC-BY",
        ],
        "Licensed under the Apache License, Version 2.0 or the Eclipse Public License.": [
            "Apache"
        ],
        "Er kam mit dem Zug. Licensed under the Apache License, Version 2.0.": [
            "Apache"
        ],
        " ".join(texts[0] for texts in NOTICES.values()): list(NOTICES),
    }
    for row in scan_licences(
        table(spark, enumerate(expected_families)), model
    ).collect():
        assert [finding.family for finding in row.findings] == expected_families[
            row.text
        ]
        assert (row.licences, row.licence) == (
            sorted(expected_families[row.text]),
            expected_families[row.text][-1],
        )


def test_detects_exact_families_for_every_template_pair(spark, model):
    templates = [(family, text) for family, texts in NOTICES.items() for text in texts]
    expected = {
        f"{text_a} {text_b}": sorted({family_a, family_b})
        for (family_a, text_a), (family_b, text_b) in permutations(templates, 2)
    }
    actual = zip(expected, detect_licences(spark, model, expected), strict=True)
    assert [
        (text, families) for text, families in actual if families != expected[text]
    ] == []


def test_handles_edge_case_rows(spark, model):
    dual_licence_text = f"Released under the MIT License.\n{make_text(1, 300_000)}\n\n🙂\n\nAll rights reserved."
    docs_df = with_conflicting_columns(
        table(
            spark,
            [
                (1, None),
                (2, ""),
                (3, "\n\n.\n"),
                (None, dual_licence_text),
                (5, dual_licence_text),
            ],
        )
    )
    results = collect_by_id(scan_licences(docs_df, model))
    assert all(
        (results[doc_id].licence, results[doc_id].findings) == ("unknown", [])
        for doc_id in (1, 2, 3)
    )
    assert results[None][1:] == results[5][1:]
    assert (results[5].licences, results[5].licence) == (
        ["MIT", "proprietary"],
        "proprietary",
    )
    matched_texts = [
        dual_licence_text[finding.start : finding.end]
        for finding in results[5].findings
    ]
    assert matched_texts == ["Released under the MIT License", "All rights reserved"]
    assert scan_licences(docs_df.limit(0), model).collect() == []


def test_learns_custom_families_without_training_documents(spark):
    custom_model = train_licence_scanner(
        table(spark, []), notices={"house": ["For use within the company only."]}
    )
    assert detect_licences(
        spark, custom_model, ["Note: for use within the company only!", make_text(1)]
    ) == [["house"], []]


def test_job_detects_expected_licences_in_sample_data(spark, data_dir):
    keywords = {
        "Apache": "Apache",
        "CC-BY-NC": "BY-NC",
        "GPL": "GNU",
        "MIT": "the MIT",
        "proprietary": "rights reserved",
    }
    result_df = jobs.document_licences(spark, data_dir).join(
        jobs.read_corpus_table(spark, data_dir), "doc_id"
    )
    for row in result_df.collect():
        assert row.licences == [
            family for family, keyword in keywords.items() if keyword in row.text
        ]
