"""Batch jobs that persist their results. Each job takes its paths as arguments.

Regular outputs must go to a new directory, with rejected input written alongside them under
``quarantine``. Models and incremental tables get a new version at their existing path.
"""
