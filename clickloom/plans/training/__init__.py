"""Jobs that train a model from a raw table.

Unless documented otherwise, each job writes a ``model`` folder (the weights, tokens, scaling
ranges and hash sizes needed for scoring), a ``losses`` report, a ``predictions`` table and a
``metrics`` report on the held-out rows. Rerunning an interrupted job with the same
``output_dir`` resumes from the latest complete checkpoint in ``checkpoints``.
"""
