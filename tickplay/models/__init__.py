"""Statistical and machine learning models of players, plays and prices."""
