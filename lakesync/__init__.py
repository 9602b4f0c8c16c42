"""lakesync: batch ingest and table reconciliation as PySpark DataFrame jobs.

``plans`` holds the jobs (register marks, enrolments, directory feeds,
phishing exercises, metadata-driven ingest, interventions), ``streaming`` their
continuous forms, ``models`` the risk scores; ``operators``, ``sources`` and
``functions`` are the building blocks they share.
"""
