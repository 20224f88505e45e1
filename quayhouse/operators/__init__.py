"""DataFrame-to-DataFrame operators, independent of any catalog or specific dataset."""
