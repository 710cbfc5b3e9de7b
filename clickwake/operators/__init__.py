"""DataFrame-to-DataFrame transformations.

The operators handle two change data formats. A *changelog* has one row per added or retracted row
(see `clickwake.functions.changes`). A database CDC log has one *event* per change, with the row's
before and after images (see `clickwake.operators.events`).
"""
