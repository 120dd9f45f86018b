"""Runnable jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

They wire the operators to the project's tables (``survey_responses``,
``request_log``, ``event_log``, ``prediction_log``, ``tuning_results``) and
write their artefacts under the session's checkpoint folder.
"""
