"""A container for the four core tables that decouples analyses from storage."""

from collections.abc import Callable, Collection
from functools import cache

from pyspark.sql import DataFrame


class Tables:
    """The users, brands, receipts and items tables, each opened lazily on first access.

    Sources partitioned by scan month also pass ``open_months`` to support partition pruning.
    """

    def __init__(
        self,
        open_table: Callable[[str], DataFrame],
        open_months: Callable[[str, Collection[str]], DataFrame] | None = None,
    ):
        self._open_table = cache(open_table)
        self._open_months = open_months or (lambda name, _: self[name])

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    def replacing(self, **overrides: DataFrame) -> "Tables":
        """Return a copy with the named tables replaced by the given DataFrames."""
        return Tables(lambda name: overrides[name] if name in overrides else self[name])

    def pruned_to(self, scan_months: Collection[str]) -> "Tables":
        """Return a copy that can skip receipt and item files with no rows for ``scan_months``."""
        return Tables(lambda name: self._open_months(name, scan_months))

    @property
    def users(self) -> DataFrame:
        return self["users"]

    @property
    def brands(self) -> DataFrame:
        return self["brands"]

    @property
    def receipts(self) -> DataFrame:
        return self["receipts"]

    @property
    def items(self) -> DataFrame:
        return self["items"]
