import math
import re
from itertools import pairwise

import pytest

from arealis.llm.licence_notices import (
    LICENCE_FAMILIES,
    GRANT_TEMPLATES,
    UNLISTED_FAMILY,
)
from arealis.llm.licence_scan import (
    LicenceModel,
    _extract_text_ngrams,
    build_labelled_paragraphs,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    TextGenerator,
    make_documents_df,
    lower,
    collect_rows,
)

# Synthetic notices whose wording does not appear in the training data.
HELD_OUT_CASES = {
    "This little project uses the MIT license, so do as you like.": "MIT",
    "Copyright 2019 Nobody. Permission is hereby granted, free of\ncharge, to any person obtaining a copy\n"
    "of this software and its documentation.": "MIT",
    "Our code is covered by a BSD 3-Clause License.": "BSD",
    "// SPDX-License-Identifier: Apache-2.0": "Apache",
    "Made available to you under the APACHE LICENSE, VERSION 2.0.": "Apache",
    "This form is subject to the terms of the Mozilla Public License, v. 2.0.": "MPL",
    "We publish it under the GNU General Public License v2.": "GPL",
    "The library falls under the GNU Lesser General Public License, version 2.1.": "LGPL",
    "The server is offered under the GNU Affero General Public License.": "AGPL",
    "Photo: somebody, CC BY 4.0.": "CC-BY",
    "Content is shared as CC BY-SA 3.0 unless noted.": "CC-BY-SA",
    "Figures (CC-BY-NC 4.0) by the authors.": "CC-BY-NC",
    "Essay published as CC BY-ND 4.0.": "CC-BY-ND",
    "The data are waived under CC0 1.0 Universal.": "Public-Domain",
    "© 2021 Example Ltd. All Rights Reserved.": "Proprietary",
    "He lost his fishing license under odd circumstances.": "unknown",
    "Der Hund spielt mit der Katze.": "unknown",
    "MIT researchers released a study of Apache helicopters.": "unknown",
    "The general public has rights, and some tables are reserved.": "unknown",
    "Licensed under the Purple Elephant Terms, version 9.": "unknown",
}

# Synthetic licence headers and mentions, mapped to the licences they grant.
LICENCE_GRANT_CASES = {
    "Copyright 2020 Acme. All rights reserved.\nSPDX-License-Identifier: MIT": ["MIT"],
    "Copyright 2020 Acme. All rights reserved. Licensed under the Apache License, Version 2.0 (the License);\n"
    "you may not use this file except in compliance with the License.": ["Apache"],
    "Copyright (c) 2009 Acme. All rights reserved.\n\nRedistribution and use in source and binary forms, with or\n"
    "without modification, are permitted provided that the following conditions are met:": [
        "BSD"
    ],
    "// SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache", "MIT"],
    "# SPDX-License-Identifier: LGPL-2.1-or-later": ["LGPL"],
    "Dual licensed under the MIT License or the GNU General Public License.": [
        "GPL",
        "MIT",
    ],
    "The MIT License (MIT)": ["MIT"],
    "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007": ["GPL"],
    "This project is not released under the MIT License.": [],
    "The court ruled on Tuesday that the GNU General Public License is an enforceable contract.": [],
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies.": [
        "unknown"
    ],
    "This program is made available under the terms of the Eclipse Public License 2.0.": [
        "unknown"
    ],
    "Released under the Sleepycat License.": ["unknown"],
    "The toolkit is distributed under the Q Public License.": ["unknown"],
}


@pytest.fixture(scope="module")
def model():
    return LicenceModel.fit()


def test_detects_held_out_notices_embedded_in_prose(spark, model):
    generator = TextGenerator(8)
    rows = [
        (i, f"{generator.prose(6)}\n{notice}\n\n{generator.prose(3)}")
        for i, notice in enumerate(HELD_OUT_CASES)
    ]
    result = sorted(
        collect_rows(model.scan(make_documents_df(spark, rows, clashing=True))),
        key=lambda row: row["doc_id"],
    )
    assert [row["license"] for row in result] == list(HELD_OUT_CASES.values())
    for row, notice in zip(result, HELD_OUT_CASES):
        confirmed_notices = [
            row["text"][finding["start"] : finding["end"]]
            for finding in row["findings"]
            if finding["confirmed"]
        ]
        assert confirmed_notices == ([notice] if row["has_license"] else [])


def test_ignores_mentions_and_prefers_grants_over_all_rights_reserved(spark, model):
    result = collect_rows(
        model.scan(make_documents_df(spark, list(enumerate(LICENCE_GRANT_CASES))))
    )
    assert {row["text"]: row["licenses"] for row in result} == LICENCE_GRANT_CASES
    for row in (row for row in result if row["licenses"] == ["unknown"]):
        assert row["has_license"] and [
            finding["family"] for finding in row["findings"]
        ] == ["unknown"]


def test_training_and_calibration_phrases_are_disjoint():
    training_text, calibration_text = (
        " ".join(dict(split))
        for split in build_labelled_paragraphs(
            {"unknown": UNLISTED_FAMILY, **LICENCE_FAMILIES}
        )
    )
    phrases = [
        *UNLISTED_FAMILY.names,
        *(max(grant.split("{}"), key=len) for grant in GRANT_TEMPLATES[1:]),
    ]
    assert all(
        (phrase in training_text) != (phrase in calibration_text) for phrase in phrases
    )
    assert any(name in calibration_text for name in UNLISTED_FAMILY.names)


def test_findings_match_reference_scanner(spark, model):
    def predict_probabilities(paragraph):
        tokens = re.findall(r"[0-9a-z\x80-\U0010ffff]+", lower(paragraph))
        keys = [
            int(_extract_text_ngrams([ngram])[1][-1])
            for ngram in {*tokens, *map(" ".join, pairwise(tokens))}
        ]
        margins = sum(
            (
                model.weights[feature_indices[key]]
                for key in keys
                if key in feature_indices
            ),
            model.biases,
        )
        return zip(model.classes, (1 / (1 + math.exp(-margin)) for margin in margins))

    generator = TextGenerator(34)
    feature_indices = {key: index for index, key in enumerate(model.ngrams.tolist())}
    texts = [
        f"{generator.prose(3)}{generator.choice(' \n')}{notice}\n\n{generator.prose(2)}"
        for notice in HELD_OUT_CASES | LICENCE_GRANT_CASES
    ]
    for row in collect_rows(
        model.scan(make_documents_df(spark, list(enumerate(texts))))
    ):
        paragraphs = list(
            re.finditer(
                r"\S.*?(?=(?<=[.!?])\s*\n|\s*\n\s*\n|\s*$)", row["text"], re.DOTALL
            )
        )
        expected = [
            (*match.span(), name, pytest.approx(p))
            for match in paragraphs
            for name, p in predict_probabilities(match[0])
            if p >= 0.2
        ]
        assert [tuple(finding.values())[:4] for finding in row["findings"]] == expected
        assert row["n_paragraphs"] == len(paragraphs)


def test_probability_ties_resolve_to_earliest_notice(spark, model):
    uniform_model = LicenceModel(
        model.classes,
        model.ngrams,
        0 * model.weights,
        0 * model.biases,
        model.templates,
    )
    notices = ["Released under the MIT License.", "Released under the Apache License."]
    rows = [(1, "\n".join(notices)), (2, "\n".join(notices[::-1]))]
    assert [
        row["license"]
        for row in collect_rows(uniform_model.scan(make_documents_df(spark, rows)))
    ] == ["MIT", "Apache"]


def test_prediction_without_template_match_is_not_confirmed(spark, model):
    [row] = collect_rows(
        model.scan(
            make_documents_df(
                spark, [(1, "Licensed under the Affero General Public terms.")]
            )
        )
    )
    assert [
        (finding["family"], finding["confirmed"]) for finding in row["findings"]
    ] == [("AGPL", False)]
    assert row["license"] == "unknown"


def test_handles_multiple_notices_long_texts_and_edge_cases(spark, model):
    generator = TextGenerator(9)
    multi_notice_text = f"Photo: CC BY 4.0.\n{generator.prose(9000)}\n{' '.join(generator.words(5000))} Released under the MIT License."
    rows = [
        (None, multi_notice_text),
        (None, multi_notice_text),
        (1, generator.prose(500)),
        *EDGE_CASE_ROWS,
    ]
    result = collect_rows(model.scan(make_documents_df(spark, rows)))
    assert (
        sorted(row["licenses"] for row in result)
        == [[]] * (len(rows) - 2) + [["CC-BY", "MIT"]] * 2
    )
    assert {
        row["n_paragraphs"] for row in result if row["doc_id"] in (9001, 9002, 9003)
    } == {0}
    assert collect_rows(model.scan(make_documents_df(spark, []))) == []
