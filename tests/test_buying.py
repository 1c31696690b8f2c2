"""Late-delivery risk, comment words and the catalogue, against plain versions and their own rules."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
from pyspark.sql import functions as F

from emporium import schemas as S
from emporium.plans import comments, registry, risk


def late_first(rows, score) -> float:
    """The share of pairs of a late and an on-time order in which the late one has the higher score; ties count half."""
    late, other = (np.sort([score(r) for r in rows if r.was_late == k]) for k in (1, 0))
    below = np.searchsorted(other, late, side="left") + np.searchsorted(other, late, side="right")
    return below.sum() / 2 / len(late) / len(other)


def test_risk_ranks_late_orders_first(spark, tables_root):
    rows = registry.late_delivery_risk(spark, f"{tables_root}/sf0.1").collect()
    judged = [r for r in rows if r.was_late is not None]
    assert len(judged) > 1000 and all(0 <= r.late_risk <= 1 for r in rows)
    assert late_first(judged, lambda r: r.late_risk) >= late_first(judged, lambda r: -(r.estimated_delivery_days or 0)) - 0.05


def test_risk_ignores_what_happens_after_the_purchase(spark, sf0001):
    t = registry.session_warehouse(spark, sf0001).table
    others = t("fact_order_items"), t("dim_customers"), t("dim_sellers")
    orders = t("fact_orders")
    later = F.col("purchase_date_key") >= 20180701
    changed = orders.withColumns({
        "is_late_delivery": F.when(later, 1 - F.col("is_late_delivery")).otherwise(F.col("is_late_delivery")),
        "actual_delivery_days": F.when(later, 99).otherwise(F.col("actual_delivery_days")),
        **{c: F.when(later, 20181231).otherwise(F.col(c)) for c in ("approved_date_key", "delivered_carrier_date_key", "delivered_customer_date_key")}})
    before, after = ({r.order_id: r.late_risk for r in risk.late_delivery_risk(df, *others).collect()} for df in (orders, changed))
    assert before.keys() == after.keys() and all(abs(before[k] - after[k]) < 1e-6 for k in before)
    unknown = risk.late_delivery_risk(orders.where(later), *others)
    assert {r.late_risk for r in unknown.collect()} == {0.5}


def test_review_words(spark):
    # Made-up comments: composed and decomposed accents, marks without a letter, several spellings of a word.
    texts = [(1, 5, "Ótimo ÓTIMO produto!", "otimo, ótimo"), (2, 1, None, "produto ruiḿ 2x ́x"), (3, None, "ruím", ""),
             (4, 4, "a1 हिन्दी", "À1_b"), (5, 7, "fim", "fim"), (6, 2, None, None), (7, 2, "produto", "PRODUTO")]
    uses, spellings = defaultdict(dict), defaultdict(set)
    for key, score, *both in texts:
        for text in both:
            runs = re.findall(r"\S+", "".join(c if unicodedata.category(c) in {"Lu", "Ll", "Lo", "Lt", "Lm", "Mn", "Mc", "Me", "Nd"} else " " for c in text or ""))
            for word in runs:
                while word and unicodedata.category(word[0])[0] == "M":
                    word = word[1:]
                if word:
                    same = "".join(c for c in unicodedata.normalize("NFD", word.lower()) if unicodedata.category(c) != "Mn" or "ऀ" <= c <= "ॿ")
                    uses[same][key] = score
                    spellings[same].add(word.lower())
    expected = set()
    for same, by_review in uses.items():
        scores = [s for s in by_review.values() if s is not None]
        mean = (Decimal(sum(scores)) / len(scores)).quantize(Decimal("0.01"), ROUND_HALF_UP) if scores else None
        expected.add((min(spellings[same], key=str.encode), len(by_review), mean))
    reviews = spark.createDataFrame(texts, "review_key long, review_score int, review_comment_title string, review_comment_message string")
    assert {tuple(r) for r in comments.review_words(reviews).collect()} == expected
