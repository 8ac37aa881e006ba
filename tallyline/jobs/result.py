"""Job results and metric collection."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class JobResult:
    """A job's main output (`rows`), metrics (`figures`) and other saved `tables` by name."""

    rows: DataFrame
    figures: Mapping[str, float | None] = field(default_factory=dict)
    tables: Mapping[str, DataFrame] = field(default_factory=dict)

    def including(self, name: str, other: "JobResult") -> "JobResult":
        """Return a copy with `other`'s metrics merged in and its rows added as table `name`."""
        metrics = {**self.figures, **other.figures}
        return JobResult(self.rows, metrics, {**self.tables, name: other.rows})

    @property
    def needs_attention(self) -> bool:
        """Whether the job finished with failed files or with the release on hold."""
        return any(
            map(self.figures.get, ("files_failed", "zones_held", "zones_stopped"))
        )


def collect_metrics(rows: DataFrame, /, **aggregates: str) -> dict[str, float | None]:
    """Evaluate named SQL aggregates over `rows` and collect the results into a dict."""
    columns = (f"{aggregate} AS {name}" for name, aggregate in aggregates.items())
    return rows.selectExpr(*columns).first().asDict()
