"""Models trained on the archive and applied to new detections: preprocessing, the risk random forest and zones."""
