"""The analyses: lazy DataFrame functions and their ``(spark, data_dir)`` jobs.

- ``report``: the eight report questions and their variants.
- ``batch_report``: the whole report job, reading four tables and writing eight CSV folders.
- ``crash_feed``: analyses over the current version of each crash report.
- ``units``, ``persons``, ``charges``: analyses of one table or of tables joined on the crash.
- ``quality``: profiles of NULLs, placeholders, repeats, conflicts and orphans.
- ``estimates``: sketches and sampling; ``linkage``: crashes linked through shared vehicles.
- ``risk_model``: the fatality risk model.
- ``building_blocks``: each operator the analyses use, as a query of its own.
"""
