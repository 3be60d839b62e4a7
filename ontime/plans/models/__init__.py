"""Statistical models that predict delays for upcoming flights and explain historical delays."""
