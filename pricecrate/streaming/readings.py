"""Track the sites, selectors and rules a stream has used, so that a restart with a different config can backfill.

    begun/2.json    the fingerprint of the second site config, written before any page is parsed with it
    complete/2      written once all earlier pages and rows affected by the change have been reprocessed

Each site config is a numbered version (a *reading*). Reverting to an earlier config also creates a new version.
"""

import json
from collections.abc import Sequence

from pyspark.sql import SparkSession

from pricecrate.plans.pages import RULES_KIND, site_fingerprint
from pricecrate.plans.versions import LayoutInterval, differences
from pricecrate.sites import Site
from pricecrate.sources.filesystem import Folder


class SiteConfigVersion:
    """The config version for ``sites``: the latest one stored under ``path``, or a new one if the config changed."""

    def __init__(self, spark: SparkSession, path: str, sites: Sequence[Site]):
        self._folder = Folder(spark, path)
        self._fingerprint = sorted(
            interval for site in sites for interval in site_fingerprint(site)
        )
        self.number = max(self._folder.numbers("begun", r"(\d+)\.json"), default=0)
        if not self.number or self._stored(self.number) != self._fingerprint:
            self.number += 1
            self._folder.write_text(
                f"begun/{self.number}.json", json.dumps(self._fingerprint)
            )

    def outdated(self) -> set[LayoutInterval]:
        """Return the intervals that the last completed version, or a later interrupted one, may have parsed differently."""
        return {
            interval for interval in self._differences() if interval.kind != RULES_KIND
        }

    def sites_with_other_rules(self) -> list[str]:
        """Return the sites whose rows may have been built with different rules, including added and removed sites."""
        return sorted(
            {
                interval.site
                for interval in self._differences()
                if interval.kind == RULES_KIND
            }
        )

    def complete(self) -> None:
        """Mark the backfill for this version as complete."""
        if self._differences():
            self._folder.write_text(f"complete/{self.number}", "")

    def _differences(self) -> set[LayoutInterval]:
        last_completed = max(self._folder.numbers("complete", r"(\d+)"), default=1)
        previous_fingerprints = map(self._stored, range(last_completed, self.number))
        return {
            interval
            for fingerprint in previous_fingerprints
            for interval in differences(fingerprint, self._fingerprint)
        }

    def _stored(self, version: int) -> list[LayoutInterval]:
        return [
            LayoutInterval(*values)
            for values in json.loads(self._folder.read_text(f"begun/{version}.json"))
        ]
