"""Default settings for the built-in queries."""

from millpond.plans.chain import build_chain
from millpond.plans.settings import JobSettings

# Capacities of 1024, 2048, 3072, 2048 and 2048 entries, in four partitions.
SETTINGS = JobSettings(statesize=10, stateratio="10,20,30,20,20", parallelism=4)
# Capacities after a restart: 2048, 1024, 1024, 4096 and 0.
UPDATED_SETTINGS = JobSettings(
    statesize=8, stateratio="25,12.5,12.5,50,0", parallelism=4
)

# Most keys have only a few dozen events, so keyed buffers are smaller.
KEY_CAPACITY = 8
KEYED_STAGES = build_chain([8, 16, 24, 16, 16])

# Fixed sink timestamp for historical replays: 2024-02-01 00:00:00 UTC.
SINK_CLOCK_MS = 1_706_745_600_000

DAY_MS = 86_400_000
