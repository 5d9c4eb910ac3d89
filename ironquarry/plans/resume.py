"""Resumable builds: an interrupted build can be completed by running it again.

A build is split into units: one per archive language and one for the repository source. Each unit
writes its own JSON Lines directory and is finished once its completion marker is stored. Readers
rely on these markers, so they never see partial output from an interrupted unit.
"""

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ironquarry.functions.languages import Languages, normalize_languages
from ironquarry.functions.licenses import LicensePolicy
from ironquarry.operators.frames import create_empty_df, union_sources
from ironquarry.operators.gate import Gate
from ironquarry.plans.build import BuildReport, build_corpus
from ironquarry.schemas import ARCHIVE_SOURCE, RECORD_SCHEMA, REPO_SOURCE
from ironquarry.sources import storage
from ironquarry.sources.jsonl import SUFFIX, read_output
from ironquarry.sources.tables import Archive, RepoTables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BuildUnit:
    """One unit of a build: its name, its settings and a function that writes it to a path."""

    name: str
    settings: dict
    write: Callable[[str], BuildReport]


def build_units(
    spark: SparkSession,
    archive: Archive | None,
    languages: Languages = None,
    repos: RepoTables | None = None,
    *,
    gate: Gate,
    policy: LicensePolicy | None = None,
) -> list[BuildUnit]:
    """Return the units that make up the output of `build_corpus` for the same arguments."""
    build = partial(build_corpus, spark, archive=archive, gate=gate, policy=policy)
    gate_settings = {**vars(gate), "tokenizer": gate.tokenizer.name}
    units = []
    for name in normalize_languages(languages):
        settings = {**gate_settings, "extensions": dict(archive.extensions)}
        write = partial(build, languages=[name])
        units.append(BuildUnit(f"{ARCHIVE_SOURCE}-{name}", settings, write))
    if repos is not None:
        settings = {
            **gate_settings,
            **vars(repos.rules),
            "licenses": policy and vars(policy),
        }
        units.append(
            BuildUnit(REPO_SOURCE, settings, partial(build, languages=[], repos=repos))
        )
    return units


@dataclass(frozen=True)
class ResumableBuild:
    """A build that stores its unit outputs and completion markers under `root`."""

    spark: SparkSession
    root: str

    def _output(self, unit_name: str) -> str:
        return f"{self.root}/{quote(unit_name, safe='')}{SUFFIX}"

    def notes(self) -> dict[str, dict]:
        """Return the completion markers (run number, settings and counts), keyed by unit name."""
        marker_dir = f"{self.root}/_finished"
        names = (
            name
            for name in storage.list_names(self.spark, marker_dir)
            if name.endswith(".json")
        )
        markers = (
            json.loads(storage.read_text(self.spark, f"{marker_dir}/{name}"))
            for name in names
        )
        return {marker["unit"]: marker for marker in markers}

    def run(self, units: Sequence[BuildUnit]) -> list[str]:
        """Write the pending units and return their names."""
        finished = self.notes()
        for unit in units:
            normalized_settings = json.loads(json.dumps(unit.settings))
            if (
                unit.name in finished
                and finished[unit.name]["settings"] != normalized_settings
            ):
                raise ValueError(
                    f"{unit.name} was finished under other settings in {self.root}"
                )

        run_no = 1 + max((marker["run_no"] for marker in finished.values()), default=0)
        pending = [unit for unit in units if unit.name not in finished]
        log.info("%d of %d units are still to be built", len(pending), len(units))
        for unit in pending:
            # These empty directories block publishing the whole build until every unit is written.
            storage.make_folder(self.spark, self._output(unit.name))
        for unit in pending:
            report = unit.write(self._output(unit.name))
            marker = {
                "unit": unit.name,
                "run_no": run_no,
                "settings": unit.settings,
                **vars(report),
            }
            path = f"{self.root}/_finished/{quote(unit.name, safe='')}.json"
            storage.create_text(self.spark, path, json.dumps(marker))
        return [unit.name for unit in pending]

    def read(self) -> DataFrame:
        """Read the records of all finished units, tagged with the `run_no` that wrote them."""
        unit_dfs = [
            read_output(self.spark, self._output(unit_name)).withColumn(
                "run_no", lit(marker["run_no"])
            )
            for unit_name, marker in self.notes().items()
        ]
        empty_df = create_empty_df(self.spark, RECORD_SCHEMA).withColumn(
            "run_no", lit(0)
        )
        return union_sources(unit_dfs or [empty_df])
