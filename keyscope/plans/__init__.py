"""Composite jobs: the restartable profile run and scheduled refresh
(``refresh``), row-count checks (``checks``) and one ready-to-run function per
job over a warehouse export folder (``jobs``)."""
