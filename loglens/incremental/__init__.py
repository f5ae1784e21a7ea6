"""Update stored results incrementally as loads arrive, without recomputing the history.

Each `merge_` function applies one load within a store's `Commit`. Scheduled batch jobs call them
directly, and `loglens.streaming` calls them once per micro-batch. Late data is always accepted.
"""
