"""DataFrame-to-DataFrame operators of the governance model.

Modules: ``sites`` (quarantine, dates, labels, duplicates), ``detections`` (count
cleaning, de-duplication, rollups, trends), ``risk`` (grids and exposure),
``licensing``, ``sharing``, ``access``, ``labeling`` (document rules, policies,
reviews, inheritance), ``documents``, ``similarity``, ``scanning``, ``graph``,
``lineage`` and ``classifier``.
"""
