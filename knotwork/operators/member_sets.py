"""List community members in id order, either in full or paginated.

Members are shuffled as bitmaps: one 64-bit word per non-empty range of 64 ids in a community.
Words are merged before the shuffle, so consecutive ids compress 32-fold, while sparse ids cost
one word per member. Spark's built-in bitmaps would cost 4,096 bytes per sparse member.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.operators.assignments import with_community_totals
from knotwork.plans.joins import Lookup
from knotwork.plans.ordering import with_running_sum


def build_member_bitmaps(assignment: DataFrame) -> DataFrame:
    """Return ``(community, first_id, bits)``, where bit ``n`` represents id ``first_id + n``."""
    id_ranges = assignment.groupBy("community", F.expr("id & -64 AS first_id"))
    return id_ranges.agg(F.expr("bit_or(shiftleft(1L, int(id & 63))) AS bits"))


def community_members(assignment: DataFrame) -> DataFrame:
    """Return ``(community, n_members, members)`` with members in ascending order.

    Each community stays compressed until its output row is built, but must fit in that single
    row. Use `paginate_members` for communities of arbitrary size.
    """
    offsets_sql = "filter(sequence(0, 63), place -> bit_get(word.bits, place) = 1)"
    ids_sql = f"transform({offsets_sql}, place -> word.first_id + place)"
    members_sql = f"flatten(transform(words, word -> {ids_sql})) AS members"
    return (
        build_member_bitmaps(assignment)
        .groupBy("community")
        .agg(
            F.expr("sum(bit_count(bits)) AS n_members"),
            F.expr("sort_array(collect_list(struct(first_id, bits))) AS words"),
        )
        .selectExpr("community", "n_members", members_sql)
    )


def paginate_members(assignment: DataFrame, page_size: int) -> DataFrame:
    """Return ``(community, n_members, page, members)`` with up to ``page_size`` ids per page.

    Members are sorted by id and pages are numbered from 0. Large communities are ranked and
    paginated across multiple tasks.
    """
    if page_size < 1:
        raise ValueError("A page must hold at least one member.")
    bitmaps = Lookup.of(
        build_member_bitmaps(assignment).withColumn("n_ids", F.bit_count("bits"))
    ).compact()
    with_totals = Lookup(
        with_community_totals(bitmaps, n_members="sum(n_ids)"), bitmaps.size
    )
    member_index_sql = "running - bit_count(shiftrightunsigned(bits, place))"
    return (
        with_running_sum(with_totals, ["community"], ["first_id"], "n_ids")
        .selectExpr("*", "explode(sequence(0, 63)) AS place")
        .where("bit_get(bits, place) = 1")
        .groupBy(
            "community",
            "n_members",
            F.expr(f"({member_index_sql}) div {page_size} AS page"),
        )
        .agg(F.expr("sort_array(collect_list(first_id + place)) AS members"))
    )
