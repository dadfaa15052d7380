"""Hand pose estimation: training data from a labelling tool's export, model inference and landmark detection."""
