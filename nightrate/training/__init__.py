"""Price model training, evaluation and selection.

`examples` splits the listings, `learners` defines the candidate models and `leaderboard` ranks them. The linear model
uses Spark ML through `regressors`. The tree models in `ensembles` are trained by the Spark jobs in `passes`, because
Spark ML's boosting supports neither a leaf count limit nor per-tree feature sampling, and runs one job per level of
every tree. `tasks`, `tallies` and `growth` contain the executor-side logic of those jobs.
"""
