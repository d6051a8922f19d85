"""Text detection: the recognizer interface and a text-layer recognizer.

A recognizer maps a document's bytes to a list of blocks in the text-detection
response shape: a ``PAGE`` block, then per line a ``LINE`` block followed by its
``WORD`` blocks, each with a fractional bounding box.  Plug in any OCR engine by
passing a factory that returns such a callable.

:class:`TextLayerRecognizer` reads documents that carry their text as a plain
text layer (for example text-based PDFs or text receipts): it takes every
printable text line and lays the lines out on a fixed grid.  It does no image recognition.
"""

from __future__ import annotations

from pyspark.sql import types as T

from ledgerlake.schemas import BLOCK

BLOCKS = T.ArrayType(BLOCK)


def _block(kind: str, text: str | None, left: float, top: float, width: float, height: float, confidence: float = 99.0) -> dict:
    return {
        "BlockType": kind,
        "Text": text,
        "Confidence": confidence,
        "Geometry": {"BoundingBox": {"Width": width, "Height": height, "Left": left, "Top": top}},
    }


#: Characters from which a printable line among binary content surely is text.
ISOLATED = 8
#: Confidence of a shorter one, which may be a chance fragment.
DOUBTFUL = 30.0


class TextLayerRecognizer:
    """Blocks of the printable text lines of a document.

    The whole document is read line by line; lines that are not printable UTF-8
    text (binary content) and, in PDF files, comments (lines starting with ``%``) are
    skipped.  Short printable lines alone inside binary content get a low confidence.
    Each line is ``line_height`` of the page high and each character ``char_width``
    wide, from a ``margin`` at the top left.
    """

    def __init__(self, margin: float = 0.05, line_height: float = 0.03, line_gap: float = 0.01, char_width: float = 0.012):
        self.margin = margin
        self.line_height = line_height
        self.line_gap = line_gap
        self.char_width = char_width

    @staticmethod
    def _text(raw: bytes) -> str | None:
        try:
            line = raw.decode("utf-8").strip()
        except UnicodeDecodeError:
            return None
        return line if line.isprintable() else None

    def lines(self, content: bytes) -> list[str]:
        """Text lines of the whole document, in order."""
        return [text for text, _ in self.rated_lines(content)]

    def rated_lines(self, content: bytes) -> list[tuple[str, float]]:
        """Text lines of the whole document with their confidence, in order.

        A line of printable UTF-8 text is sure when it is next to another such line (blank
        lines ignored) or at least ``ISOLATED`` characters long: binary content can hold
        short printable fragments between newline bytes, but hardly longer ones.
        """
        segments = [raw for raw in bytes(content or b"").split(b"\n") if raw.strip()]
        texts = [self._text(raw) for raw in segments]
        pdf, out = bytes(content or b"").startswith(b"%PDF"), []
        for i, text in enumerate(texts):
            if text is None:
                continue
            near = len(text) >= ISOLATED or len(texts) == 1 or (i > 0 and texts[i - 1] is not None) or (i + 1 < len(texts) and texts[i + 1] is not None)
            if not (pdf and text.startswith("%")):
                out.append((text, 99.0 if near else DOUBTFUL))
        return out

    def __call__(self, content: bytes) -> list[dict]:
        blocks = [_block("PAGE", None, 0.0, 0.0, 1.0, 1.0)]
        for i, (line, sure) in enumerate(self.rated_lines(content)):
            top = self.margin + i * (self.line_height + self.line_gap)
            blocks.append(_block("LINE", line, self.margin, top, len(line) * self.char_width, self.line_height, sure))
            offset = 0
            for word in line.split():
                start = line.index(word, offset)
                offset = start + len(word)
                blocks.append(
                    _block("WORD", word, self.margin + start * self.char_width, top, len(word) * self.char_width, self.line_height, sure)
                )
        return blocks


def text_layer_recognizer() -> TextLayerRecognizer:
    """Factory of the default recognizer (loaded once per task)."""
    return TextLayerRecognizer()
