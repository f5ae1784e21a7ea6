"""Test licence detection on held-out notices. All company names are fictional."""

import numpy as np
import pyarrow as pa
import pytest

from loglens.llm import licences, queries
from loglens.llm.ragged import Ragged
from loglens.llm.softmax import SparseLogistic, softmax
from loglens.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted,
    generate_text,
)

HELD_OUT_NOTICES = {
    "Acme Tools is open source, made available to you under the MIT license.": "MIT",
    "// SPDX-License-Identifier: Apache-2.0": "Apache",
    "# under the terms of the GNU General\n# Public License as published by the FSF": "GPL",
    "You should have received a copy of the GNU Lesser General Public License with it.": "LGPL",
    "Our server code falls under the GNU Affero General Public License v3.": "AGPL",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "MPL",
    "Acme is provided under a BSD 3-Clause License, see COPYING.": "BSD",
    "Photo by Ann (CC BY 4.0)": "CC-BY",
    "Text is available under the Creative Commons Attribution-ShareAlike License.": "CC-BY-SA",
    "Photo by Ben, “CC BY-NC-SA 3.0”": "CC-BY-NC",
    "© 1999 ACME LTD. ALL RIGHTS RESERVED.": "proprietary",
    "Copyright 2024 Acme. All rights reserved. Licensed under the ISC License.": "ISC",
    "This is free and unencumbered software released into the public domain.": "public-domain",
    "The general public needs no license to fish here.": None,
    "Sie kam mit dem Zug, alle Plätze waren reserviert.": None,
    "Licensed under the Acme Private License, Version 2.0.": None,
    "An Apache helicopter landed near MIT.": None,
}
SAMPLE_NOTICES = {
    "Licensed under the Apache License": "Apache",
    "Licensed under CC BY-NC": "CC-BY-NC",
    "GNU General Public License": "GPL",
    "under the MIT License": "MIT",
    "All rights reserved": "proprietary",
}


@pytest.fixture(scope="module")
def model():
    background = [generate_text(seed, 50) for seed in range(200)] + [
        "Released under the MIT License."
    ] * 50
    return licences.fit_licence_model(background)


def families(model, text, min_coverage=licences.MIN_TEMPLATE_COVERAGE):
    (findings,) = model.findings(
        pa.array([text]), licences.MIN_CONFIDENCE, min_coverage
    ).to_pylist()
    return [finding["family"] for finding in findings]


@pytest.mark.parametrize("notice", HELD_OUT_NOTICES)
def test_classifies_held_out_notices_standalone_and_in_long_paragraph(model, notice):
    expected = [HELD_OUT_NOTICES[notice]] if HELD_OUT_NOTICES[notice] else []
    assert families(model, notice) == expected
    assert (
        families(
            model, f"{generate_text(0, 300, 300)} {notice} {generate_text(1, 300, 300)}"
        )
        == expected
    )


def test_drops_predictions_below_min_template_coverage(model):
    scrambled = "License Public General GNU, GNU General, General Public"
    assert families(model, scrambled, min_coverage=0) == ["GPL"]
    assert families(model, scrambled) == []


def test_classifies_non_licence_text_as_unknown_with_high_confidence(model):
    probs = model.probabilities(
        ["", *(generate_text(f"new{n}", 10 * n) for n in range(1, 30))]
    )
    assert model.families[0] == licences.UNKNOWN and probs[:, 0].min() > 0.9


def test_calibration_reduces_confidence_to_match_accuracy():
    features = Ragged(np.arange(1000) % 2, np.arange(1001))
    labels = features.values ^ (np.arange(1000) < 200)
    calibrated = SparseLogistic(4 * np.eye(2), np.zeros(2)).calibrated(
        features, labels, 0
    )
    assert softmax(calibrated.logits(features)).max(axis=1) == pytest.approx(
        0.8, abs=0.03
    )


def test_findings_report_paragraph_byte_offsets_in_long_text(spark, model):
    text = f"Released under the MIT License.\r\n{generate_text(0, 100_000)}\ntitle\n \nAll rights reserved"
    licensed_row, *edge_case_rows = collect_sorted(
        licences.scan_licences(
            make_documents_df(spark, [text, *EDGE_CASE_TEXTS]), model
        )
    )
    assert (
        licensed_row.families == ["MIT", "proprietary"]
        and licensed_row.licence in licensed_row.families
    )
    assert [
        text.encode()[finding.start : finding.end].strip()
        for finding in licensed_row.findings
    ] == [
        b"Released under the MIT License.",
        b"All rights reserved",
    ]
    assert all(row[-3:] == ([], [], licences.UNKNOWN) for row in edge_case_rows)


def test_query_detects_notices_in_sample_documents(spark, data_dir):
    docs = collect_sorted(read_table(spark, data_dir, "documents"))
    expected = [
        sorted(
            family for notice, family in SAMPLE_NOTICES.items() if notice in doc.text
        )
        for doc in docs
    ]
    assert [
        row.families for row in collect_sorted(queries.licence_scan(spark, data_dir))
    ] == expected
