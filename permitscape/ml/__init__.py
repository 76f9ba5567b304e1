"""Feature scaling, dataset splitting, clustering, classification and evaluation metrics."""
