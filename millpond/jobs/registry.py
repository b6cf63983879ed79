"""Maintain the first-seen registry table: import entries, merge emissions and prune."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millpond.operators.emissions import EVENT_KEY_COLUMNS, get_first_emissions
from millpond.operators.positions import filter_replayable
from millpond.sources.tables import SCHEMAS
from millpond.storage.batch_table import BatchTable

_IMPORT_STEP = 0
