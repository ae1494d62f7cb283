"""Combined models against NumPy."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from loupe.plans import scores


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ensembles_match_numpy(spark, request, which):
    folder = request.getfixturevalue(which)
    by_image: dict = {}
    for r in scores.labelled_scores(spark, folder).collect():
        v = np.array([np.nan if x is None else x for x in r.scores], float)
        if r.model in scores.STORED_MODELS and len(v) == 10 and np.isfinite(v).all():
            e = np.exp(v - v.max())
            by_image.setdefault((r.image_id, r.label, r.role), {})[r.model] = e / e.sum()
    found = {k: v for k, v in by_image.items() if len(v) == 3}
    expected = {}
    for n in (1, 2, 3):
        for group in combinations(sorted(scores.STORED_MODELS), n):
            for role in {role for _, _, role in found}:
                right = [sum(p[m] for m in group).argmax() == label for (_, label, r), p in found.items() if r == role]
                expected["+".join(group), role] = (sum(right), len(right))
    got = {(r.models, r.role): (r.correct, r.total) for r in scores.ensemble_report(spark, folder).collect()}
    assert got == expected and found


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_label_issues_match_a_loop(spark, request, which):
    folder = request.getfixturevalue(which)
    rows: dict = {}
    for r in scores.labelled_scores(spark, folder).collect():
        v = np.array([np.nan if x is None else x for x in r.scores], float)
        if len(v) == 10 and np.isfinite(v).all():
            e = np.exp(v - v.max())
            rows.setdefault(r.model, []).append((r.image_id, r.label, e / e.sum()))
    expected = {}
    for model, images in rows.items():
        usual = {c: np.mean([p[c] for _, label, p in images if label == c]) for c in {label for _, label, _ in images}}
        for image, label, p in images:
            sure = [c for c in sorted(usual) if p[c] >= usual[c] * (1 - 1e-12)]
            best = max(sure, key=lambda c: (p[c], -c)) if sure else label
            if best != label:
                expected[image, model] = (label, best, pytest.approx(p[label]), pytest.approx(p[best]))
    got = {(r.image_id, r.model): tuple(r)[2:] for r in scores.label_issues(spark, folder).collect()}
    assert got == expected and got
