"""Ordered keyword rules: the first rule whose keyword occurs in the text wins.

Rules come from a table ``(rule_order, keyword, category)``. Several keywords
may share one order; a row with a NULL keyword names the default category.
The keywords become one constant array that each text is tested against in
order, so rows are classified without a join, whatever the number of rules.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class KeywordRules:
    # (rule_order, category, keywords) in ascending rule order
    ordered: tuple[tuple[int, str, tuple[str, ...]], ...]
    default: str | None


def rules_from_rows(rows) -> KeywordRules:
    groups: dict[tuple[int, str], list[str]] = {}
    default = None
    default_order = None
    for r in rows:
        order, keyword, category = r[0], r[1], r[2]
        if keyword is None:
            if default_order is None or order < default_order:
                default, default_order = category, order
            continue
        groups.setdefault((order, category), []).append(keyword)
    ordered = tuple(
        (order, category, tuple(sorted(set(kws))))
        for (order, category), kws in sorted(groups.items())
    )
    return KeywordRules(ordered, default)


def rules_from_table(rules: DataFrame) -> KeywordRules:
    """The rules of a table that people keep by hand; it is read on the driver."""
    return rules_from_rows(rules.select("rule_order", "keyword", "category").collect())


def has_keyword(col: Column, rules: KeywordRules) -> Column:
    """Whether ``lower(col)`` contains the keyword of any rule, inside words too."""
    keywords = sorted({k for _, _, listed in rules.ordered for k in listed})
    known = F.from_json(F.lit(json.dumps(keywords)), "array<string>")
    return F.exists(known, lambda keyword: F.lower(col).contains(keyword))


def classify_keywords(col: Column | str, rules: KeywordRules) -> Column:
    """Category of the smallest-order rule with a keyword inside ``lower(col)``.

    Keywords match anywhere, inside words too. A NULL input gives NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    pairs = [
        {"keyword": keyword, "category": category}
        for _, category, keywords in rules.ordered
        for keyword in keywords
    ]
    listed = F.from_json(F.lit(json.dumps(pairs)), "array<struct<keyword:string,category:string>>")
    # The one-element array lower-cases the text once, not for each keyword.
    found = F.transform(
        F.array(F.lower(c)),
        lambda text: F.try_element_at(F.filter(listed, lambda r: text.contains(r["keyword"])), F.lit(1)),
    )[0]
    category = F.when(found.isNotNull(), found["category"]).otherwise(F.lit(rules.default).cast("string"))
    return F.when(c.isNotNull(), category)
