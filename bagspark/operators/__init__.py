"""DataFrame-to-DataFrame operators of the slide-to-bag-to-model workflow."""
