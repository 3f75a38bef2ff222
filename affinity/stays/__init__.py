"""Hospital length-of-stay prediction: features, scaling, training, evaluation and scoring."""
