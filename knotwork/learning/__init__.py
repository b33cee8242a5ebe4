"""Graph machine learning models: classifiers, embeddings, roles and memberships."""
