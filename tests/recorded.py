"""Made-up or landed answers that stand in for a live host."""


class RecordedTransport:
    """Answers each URL with its responses in order, then repeats the last one."""

    def __init__(self, responses):
        self.responses, self.calls = responses, {}

    def get(self, url):
        seen = self.calls.get(url, 0)
        self.calls[url] = seen + 1
        answers = self.responses.get(url)
        return answers[min(seen, len(answers) - 1)] if answers else (404, None)
