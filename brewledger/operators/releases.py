"""Idempotent loads: rows of a release merged into stored tables by their first column.

A load never depends on how often it ran: loading the same release again finds every id
stored and leaves the tables as they are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import Tables

#: Tables of a catalogue release whose stored rows win over released ones.
KEPT_AS_STORED = ("ingredients", "inventory", "menu_items")


@dataclass
class Merged:
    """A table after a load, and what became of each row: its key and ``outcome``."""

    table: DataFrame
    outcomes: DataFrame


def merge_by_key(stored: DataFrame, given: DataFrame, replace: bool = False, removed: Column | None = None) -> Merged:
    """Add the rows of ``given`` whose key, the first column, is not stored yet.

    A row whose key is stored is ``skipped``, or with ``replace`` takes the stored row's place
    (``replaced``); new ones are ``inserted``. Stored rows that meet ``removed`` go first, and are reported as
    ``deleted`` if their key does not come back. Of rows given with one key, the least in column order counts.
    Both sides meet in one join on the key.
    """
    key, columns = stored.columns[0], stored.columns
    goes = F.coalesce(removed, F.lit(False)) if removed is not None else F.lit(False)
    old = stored.select(F.col(key), F.struct(*columns).alias("_old"), goes.alias("_goes"))
    new = given.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(F.struct(*columns)).alias("_new"))
    both = old.join(new, key, "full_outer")
    has_old, has_new = F.col("_old").isNotNull(), F.col("_new").isNotNull()
    outcome = (F.when(has_new & ~has_old, "inserted")
               .when(has_new & (F.col("_goes") | F.lit(replace)), "replaced")
               .when(has_new, "skipped").when(F.col("_goes"), "deleted"))
    row = F.when(outcome.isin("inserted", "replaced"), F.col("_new")).when(F.coalesce(outcome != "deleted", F.lit(True)), F.col("_old"))
    after = both.select(row.alias("_row")).where("_row IS NOT NULL").select("_row.*")
    return Merged(after, both.select(key, outcome.alias("outcome")).where("outcome IS NOT NULL"))


def merge_release(t: Tables, release: Tables) -> dict[str, Merged]:
    """The catalogue tables with a release loaded into them.

    Missing ingredients, stock rows and menu items are added. Recipes are reloaded: every link of the menu items from
    the release's smallest to its largest id goes, and each released link takes its id, replacing a link that is
    still there. A release without menu items removes no link.
    """
    merged = {name: merge_by_key(t[name], release[name]) for name in KEPT_AS_STORED}
    least, most = release.menu_items.agg(F.min("id"), F.max("id")).first()
    reloaded = F.lit(False) if least is None else F.col("menu_item_id").between(least, most)
    merged["menu_item_ingredients"] = merge_by_key(t.menu_item_ingredients, release.menu_item_ingredients, replace=True,
                                                   removed=reloaded)
    return merged
