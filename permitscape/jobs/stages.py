"""Pipeline orchestration: run the stages in order and resume interrupted runs."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from permitscape.jobs.explore import explore
from permitscape.jobs.extract import get_collect_inputs, collect_raw_layer
from permitscape.jobs.models import compare_models
from permitscape.jobs.prepare import prepare
from permitscape.settings import Settings
from permitscape.sources.layers import Layers

log = logging.getLogger(__name__)

STAGES = ("collect", "prepare", "explore", "model")

# The model stage is much slower than the others, so it is opt-in.
DEFAULT_STAGES = STAGES[:3]


def run_all_stages(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = Settings(),
    fresh: bool = False,
) -> DataFrame:
    """Run collect, prepare and explore, each on the previous stage's output; return the panel."""
    layers = Layers.at(spark, output)
    run_stages(source, layers, DEFAULT_STAGES, settings, fresh)
    return layers.read_panel()


def run_stages(
    source: str,
    layers: Layers,
    stages: Collection[str],
    settings: Settings = Settings(),
    fresh: bool = False,
) -> list[str]:
    """Run the given stages in pipeline order and return the names of those executed.

    Unless ``fresh`` is set, a stage is skipped if it already finished with the same inputs and
    settings. A failed stage stays marked as unfinished, and downstream stages do not run.
    """
    if unknown_stages := set(stages) - set(STAGES):
        raise ValueError(
            f"unknown stages {sorted(unknown_stages)}; choose from {', '.join(STAGES)}"
        )
    executed_stages = []
    for stage in (stage for stage in STAGES if stage in stages):
        inputs = _get_stage_inputs(stage, source, layers, settings)
        last_run = layers.last_run(stage)
        if (
            not fresh
            and last_run
            and last_run["finished"]
            and last_run["inputs"] == inputs
        ):
            log.info("%s: already finished", stage)
            continue
        log.info("%s: running", stage)
        _run_stage(stage, source, layers, settings, inputs)
        executed_stages.append(stage)
    return executed_stages


def _get_stage_inputs(
    stage: str, source: str, layers: Layers, settings: Settings
) -> dict:
    if stage == "collect":
        return get_collect_inputs(layers.spark, source, settings.extract)
    if stage == "prepare":
        return layers.inputs_from("collect", settings.prepare)
    if stage == "explore":
        return layers.inputs_from("prepare", settings.explore)
    return layers.inputs_from("prepare", settings.model)


def _run_stage(
    stage: str, source: str, layers: Layers, settings: Settings, inputs: dict
) -> None:
    if stage == "collect":
        collect_raw_layer(layers.spark, source, layers.root, settings.extract)
    elif stage == "prepare":
        prepare(layers.raw, layers, settings.prepare, inputs)
    elif stage == "explore":
        explore(layers, layers, settings.explore)
    else:
        compare_models(layers.read_panel(), layers, settings.model, inputs)
