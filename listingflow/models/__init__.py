"""Models trained on the listings.

Each supervised model module exposes the same four functions. ``describe`` builds examples from the
input tables, ``train`` fits a model on the examples that are not held out, ``predict`` scores every
example, and ``quality`` evaluates the predictions on the held-out set. A model is a table, so it
can be saved and applied to other data later.
"""
