"""Resolve the email recipients for each zone and division."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.sql import exprs, first_non_null, concat_ordered, literal
from tallyline.functions.text import is_usable, usable
from tallyline.operators.directories import division_names, count_variants
from tallyline.operators.groups import SkewAwareGroups, group_aggregate
from tallyline.settings import DEFAULT_SETTINGS, Settings

_CONTACT_COLUMNS = ["zone_code", "zone_name", "zone_email"]


def filter_mailed_lines(
    lines: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Keep lines whose raw zone code starts with one of `settings.mailed_prefixes`."""
    conditions = (
        f"startswith(zone_code, {literal(prefix)})"
        for prefix in settings.mailed_prefixes
    )
    return lines.filter(" OR ".join(conditions))


def zone_contacts(lines: DataFrame) -> DataFrame:
    """Return each mailed zone's distinct name and email pairs, flagging the first valid one."""
    mailed_lines = filter_mailed_lines(lines)
    contacts = SkewAwareGroups(
        mailed_lines, ["zone_code"], ["zone_name", "zone_email"]
    ).with_columns(
        count_variants(mailed_lines, _CONTACT_COLUMNS).selectExpr(
            "*", f"{is_usable('zone_email')} AS is_valid"
        ),
        chosen_seq=group_aggregate("min", "IF(is_valid, first_row_seq, NULL)"),
    )
    is_chosen_expr = "first_row_seq <=> chosen_seq AS is_chosen"
    return contacts.selectExpr(
        "first_row_seq", *_CONTACT_COLUMNS, "line_count", "is_valid", is_chosen_expr
    )


def zone_addresses(
    lines: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return `to_list` and `zone_name` from each mailed zone's first line with a usable email."""
    contacts = count_variants(
        filter_mailed_lines(lines, settings), _CONTACT_COLUMNS
    ).selectExpr("*", f"{usable('zone_email')} AS address")
    return contacts.groupBy("zone_code").agg(
        *exprs(
            "min_by(zone_name, first_row_seq) FILTER (WHERE address IS NOT NULL) AS zone_name",
            f"{first_non_null('address', 'first_row_seq')} AS to_list",
        )
    )


def zone_cc_lists(lines: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Return each mailed zone's distinct area manager emails, in order of first appearance."""
    address_lines = filter_mailed_lines(lines, settings).selectExpr(
        "*", f"{usable('area_email')} AS address"
    )
    by_zone = count_variants(address_lines, ["zone_code", "address"]).groupBy(
        "zone_code"
    )
    cc_list = concat_ordered("address", "first_row_seq")
    return by_zone.agg(*exprs(f"{cc_list} AS cc_list", "count(address) AS cc_count"))


def division_addresses(
    lines: DataFrame, recipients: DataFrame, routes: DataFrame
) -> DataFrame:
    """Return each division's To, CC and BCC lists, setting `is_mapped` if it is in `recipients`.

    The To list preserves recipient order and duplicates. The CC list is looked up by the
    tracker's affiliate, falling back to the default route if that affiliate has none.
    """
    entries = recipients.selectExpr(
        "division_code", "entry_seq", f"{usable('email')} AS address"
    )
    to_list = concat_ordered("address", "entry_seq")
    to_lists = entries.groupBy("division_code").agg(
        *exprs(f"{to_list} AS to_list", "count(address) AS to_count")
    )
    distinct_addresses = "array_sort(array_distinct(flatten(collect_list(addresses))))"
    address_list = F.expr(f"array_join({distinct_addresses}, '; ')")
    cc_lists = (
        routes.filter("list_kind = 'cc'")
        .groupBy("affiliate")
        .agg(address_list.alias("cc_list"))
    )
    shared_lists = {
        kind: routes.filter(f"list_kind = '{kind}'").agg(address_list).scalar()
        for kind in ("default_cc", "bcc")
    }
    return (
        division_names(lines)
        .join(to_lists, "division_code", "left")
        .join(cc_lists, "affiliate", "left")
        .withColumns(shared_lists)
        .selectExpr(
            "division_code",
            "affiliate",
            "division_name",
            "coalesce(to_list, '') AS to_list",
            "coalesce(to_count, 0) AS to_count",
            "coalesce(cc_list, default_cc) AS cc_list",
            "bcc AS bcc_list",
            "to_count IS NOT NULL AS is_mapped",
        )
    )
