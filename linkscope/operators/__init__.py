"""DataFrame-to-DataFrame operators over pages, links, graphs, requests and models."""
