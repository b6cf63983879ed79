"""Reference implementations that compute buffer contents one event at a time using plain lists."""

from collections import Counter, defaultdict

from millpond.functions.routes import Route


def get_partition(strategy, seq, parallelism):
    return (seq // parallelism if strategy is Route.BLOCK else seq) % parallelism


def build_padded_buffers(emissions, stages, parallelism, initial_state=None):
    """Return lists of (seq, payload) keyed by (run_id, stage, partition_no). Initial state entries have no seq."""
    buffers = defaultdict(
        list,
        {
            key: [(None, text) for text in texts]
            for key, texts in (initial_state or {}).items()
        },
    )
    events = {
        (run_id, seq): payload
        for run_id, seq, _, payload, _ in sorted(emissions, key=lambda row: row[:3])
    }
    for (run_id, seq), payload in events.items():
        for stage in stages:
            key = (run_id, stage.name, get_partition(stage.route, seq, parallelism))
            untrimmed = buffers[key] + [(seq, payload)] * (
                stage.capacity + 1 - len(buffers[key])
            )
            buffers[key] = untrimmed[len(untrimmed) - stage.capacity :]
    return buffers


def build_padded_buffer_rows(emissions, stages, parallelism):
    """Return the padded buffers as a multiset of (run_id, stage, seq, partition_no, payload, copies) rows."""
    return Counter(
        (run_id, stage, seq, partition_no, payload, copies)
        for (run_id, stage, partition_no), entries in build_padded_buffers(
            emissions, stages, parallelism
        ).items()
        for (seq, payload), copies in Counter(entries).items()
    )


def build_keyed_buffers(events, stages, initial_state):
    """Return lists of payloads keyed by (stage, event_key)."""
    buffers = defaultdict(list, initial_state)
    for _, key, payload, _ in sorted(
        {event for event in events if event[1] is not None}
    ):
        for stage in stages:
            untrimmed = [*buffers[stage.name, key], payload]
            buffers[stage.name, key] = untrimmed[
                max(len(untrimmed) - stage.capacity, 0) :
            ]
    return buffers


def build_keyed_buffer_rows(events, stages):
    """Return the keyed buffers as a multiset of (stage, event_key, slot, event_id, payload) rows."""
    payloads_by_key = defaultdict(dict)
    for event_id, key, payload, _ in events:
        if key is not None:
            payloads_by_key[key][event_id] = payload
    return Counter(
        (stage.name, key, slot, event_id, payloads[event_id])
        for stage in stages
        for key, payloads in payloads_by_key.items()
        for slot, event_id in enumerate(
            sorted(payloads)[max(len(payloads) - stage.capacity, 0) :], 1
        )
    )
