"""Named experiments on lake tables: train, evaluate, save, score and explain MLlib models."""
