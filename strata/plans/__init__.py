"""Jobs over the customer tables.

Each module builds one family of jobs from the operators. The functions
named after a job take a session and the folder holding the source tables
(``customer_batches``, ``customer_cdc``, ``batch_manifest``,
``silver_versions``, ``version_history`` and ``audit_history``, each as
``{folder}/{name}.parquet``) and return the job's result as a DataFrame.
Jobs that write tables put them in a new folder under the session's
checkpoint folder (see :func:`strata.sources.workspace`) and return what
they wrote, read back, so the result's lineage starts at stored files.
"""
