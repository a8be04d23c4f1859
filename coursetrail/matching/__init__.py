"""Match submissions to the web requests that created them, and evaluate match quality."""
