"""Models trained on historical data to estimate inputs that the forecast otherwise assumes.

Each fitted model is saved to a new folder under ``<output_dir>/_models``. It is published by writing
a one-row evaluation table that records the folder, the model's error and a baseline error.
"""
