"""DataFrame -> DataFrame steps of the job: landing, panel, scores, linkage, careers, ranking, text, quality."""
