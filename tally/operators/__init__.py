"""DataFrame -> DataFrame operators.

* ``sequence``  -- ordered windows per place that split busy places, and
  deterministic global row positions.
* ``series``    -- increments, trailing means, change detection, trends and
  per-place quality checks.
* ``snapshot``  -- latest and previous readings, pairing, World total.
* ``lookup``    -- code and name look-ups, watchlists, paging, orderings.
* ``estimates`` -- nowcasts, population projection and shares, report text,
  tick alerts.
* ``ingest``    -- entity feed, landed documents, rejects, unseen days, ids.
"""
