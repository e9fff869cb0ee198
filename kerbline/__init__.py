"""PySpark jobs for a taxi data platform.

Shared components are in ``functions``, ``operators``, ``sources``, ``storage`` and ``plans``. The jobs built
on them are in ``trips``, ``lake``, ``loads``, ``cdc``, ``dimensions``, ``streaming``, ``graph`` and
``spatial``, and ``cli`` exposes them as commands. ``llm`` prepares text corpora; no other subpackage depends on it.
"""
