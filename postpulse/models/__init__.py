"""Models trained on posts, markers and labelled reviews."""
