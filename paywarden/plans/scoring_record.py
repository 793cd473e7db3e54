"""Feature table lineage: the source file fingerprint and scoring rules of each day partition."""

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from paywarden.functions.rules import DEFAULT_RULES, RiskRules
from paywarden.sources import lake
from paywarden.sources.folders import Folder
from paywarden.sources.partitioned_table import partition_path

_SOURCE_VERSIONS_PATH = "_scored_from"


def compute_partition_fingerprints(spark: SparkSession, path: str) -> dict[str, int]:
    """Hash each day partition's file names. Names are never reused, so the hash detects changes."""
    file_name_hash = F.xxhash64(F.substring_index("path", "/", -1))
    files_by_day = lake.list_files(spark, path).groupBy(partition_path())
    return dict(files_by_day.agg(F.bit_xor(file_name_hash)).collect())


def _deserialize_rules(fields: dict) -> RiskRules:
    return RiskRules(**fields | {"night_hours": tuple(fields["night_hours"])})


@dataclass
class ScoringRecord:
    """The default rules, plus source fingerprints and backfill rule overrides by day partition."""

    rules: RiskRules = DEFAULT_RULES
    fingerprints: dict[str, int] = field(default_factory=dict)
    backfilled: dict[str, RiskRules] = field(default_factory=dict)

    def rules_of(self, day: str) -> RiskRules:
        return self.backfilled.get(day, self.rules)

    @classmethod
    def load(cls, features_folder: Folder) -> "ScoringRecord":
        versions = [
            name
            for name in (features_folder / _SOURCE_VERSIONS_PATH).names()
            if name.isdigit()
        ]
        if not versions:
            return cls()
        stored = json.loads(
            (features_folder / _SOURCE_VERSIONS_PATH).read_marker(versions[-1])
        )
        backfilled = {
            day: _deserialize_rules(rules)
            for day, rules in stored["backfilled"].items()
        }
        return cls(
            _deserialize_rules(stored["rules"]), stored["fingerprints"], backfilled
        )

    def store(self, features_folder: Folder) -> None:
        versions_folder = features_folder / _SOURCE_VERSIONS_PATH
        latest_version = max(
            (int(name) for name in versions_folder.names() if name.isdigit()), default=0
        )
        versions_folder.write_marker(
            f"{latest_version + 1:09}", json.dumps(asdict(self))
        )
